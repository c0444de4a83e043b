"""Tests for connected components and shortest paths against simple reference implementations."""

import heapq
import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from roadlag.operators import components, routing
from roadlag.operators.components import component_labels, road_components
from roadlag.queries import network
from tests.brute_force import metres_between, to_coordinates
from tests.builders import LonLat, edge, make_dataframe, make_road
from tests.compare import collect_sorted


def _reference_bridges(roads: list[dict], edges: list[dict]) -> dict[tuple, tuple]:
    neighbours = defaultdict(set)
    for vertices in (
        to_coordinates(line) for way in roads for line in way["the_geom"] or []
    ):
        for a, b in pairwise(vertices):
            neighbours[a].add(b)
            neighbours[b].add(a)

    def find_shortest_distance(source: LonLat, target: LonLat) -> float | None:
        queue, visited = [(0.0, source)], set()
        while queue and queue[0][0] <= 2000:
            metres, vertex = heapq.heappop(queue)
            if vertex == target:
                return metres
            if vertex not in visited:
                visited.add(vertex)
                for neighbour in neighbours[vertex]:
                    heapq.heappush(
                        queue, (metres + metres_between(vertex, neighbour), neighbour)
                    )
        return None

    lines = sorted(
        {
            (row["shape_id"], row["edge_seq_num"]): to_coordinates(row["the_geom"])
            for row in edges
        }.items()
    )
    return {
        (*key, next_key[1]): (
            metres_between(a[-1], b[0]),
            find_shortest_distance(a[-1], b[0]),
        )
        for (key, a), (next_key, b) in pairwise(lines)
        if key[0] == next_key[0] and a[-1] != b[0]
    }


def _assert_bridges(actual_df, expected: dict[tuple, tuple]) -> None:
    rows = collect_sorted(actual_df)
    assert [row[:3] for row in rows] == list(expected)
    for row in rows:
        assert row[3:] == pytest.approx(expected[row[:3]])


def test_chain_star_and_pair_components_each_get_one_label(spark):
    rng = random.Random(4)
    random_nodes = rng.sample(range(-(10**15), -1), 1500)
    groups = [
        list(range(1500)),
        random_nodes,
        list(range(10**6, 10**6 + 25_000)),
        [2**63 - 1, -(2**63)],
    ]
    links = [
        *pairwise(groups[0]),
        *pairwise(random_nodes),
        *((groups[2][0], n) for n in groups[2]),
        tuple(groups[3]),
    ]
    labels_df = component_labels(
        make_dataframe(spark, "node bigint, neighbour bigint", links + [(7777, 7777)]),
        links_per_task=200,
    )
    nodes_by_label = defaultdict(set)
    for node, label in collect_sorted(labels_df):
        nodes_by_label[label].add(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, groups))
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_roads_connect_only_at_shared_vertices(spark):
    roads = [
        make_road(5, [(0, 0), (2, 0)], [(8, 8), (9, 9)]),
        make_road(3, [(7, 9), (9, 9), (9, 7)]),
        make_road(4, [(1, -1), (1, 1)]),
        make_road(6, [(-0.0, 0)]),
        make_road(1),
    ]
    assert collect_sorted(
        road_components(make_dataframe(spark, "roads", roads * 2))
    ) == [(1, 1, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (6, 3, 3)]


def test_gap_bridging_across_tiles_matches_full_graph_search(spark, monkeypatch):
    monkeypatch.setattr(routing, "_SEARCHES_PER_TASK", 20)
    rng = random.Random(5)

    def to_lon_lat(x: int, y: int) -> LonLat:
        return round(0.004 * x + 0.001 * math.sin(y), 6), round(60 + 0.002 * y, 6)

    segments = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(-12, 12)
        for y in range(-12, 12)
        for dx in (0, 1)
    ]
    roads = [
        make_road(n, [to_lon_lat(*a), to_lon_lat(*b)])
        for n, (a, b) in enumerate(segments)
        if rng.random() < 0.62
    ]
    edges = [
        edge("off the map", 0, 1, to_lon_lat(0, 0)),
        edge("off the map", 1, 1, (0.000001, 60)),
    ]
    for n in range(200):
        x, y = rng.randint(-8, 8), rng.randint(-8, 8)
        edges += [
            edge(str(n), 0, 1, to_lon_lat(x, y)),
            edge(
                str(n), 3, 1, to_lon_lat(x + rng.randint(-7, 7), y + rng.randint(-7, 7))
            ),
        ]
    expected = _reference_bridges(roads, edges)
    assert 40 < sum(metres is None for _, metres in expected.values()) < 160
    _assert_bridges(
        routing.bridge_edge_gaps(
            make_dataframe(spark, "matched_ways", edges * 2),
            make_dataframe(spark, "roads", roads * 2),
        ),
        expected,
    )


def test_stored_shape_gaps_are_bridged_by_shortest_paths(spark, data, duck):
    expected = _reference_bridges(
        *(
            duck.sql(f"FROM {name}").to_arrow_table().to_pylist()
            for name in ("roads", "matched_ways")
        )
    )
    assert any(metres for _, metres in expected.values())
    _assert_bridges(network.bridge_edge_gaps(spark, data), expected)


def test_first_pass_task_count_scales_with_link_count(spark, monkeypatch):
    task_counts = []
    original_fn = components._deal_out
    monkeypatch.setattr(
        components,
        "_deal_out",
        lambda *args: task_counts.append(args[1]) or original_fn(*args),
    )
    labels_df = component_labels(
        spark.range(1, 3001).selectExpr("id AS node", "0L AS neighbour"),
        links_per_task=500,
    )
    assert task_counts[0] == 12 and collect_sorted(
        labels_df, "count(*)", "count(DISTINCT label)"
    ) == [(3001, 1)]
