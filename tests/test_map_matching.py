"""Tests that map matching recovers known paths on a synthetic street grid and closely follows the stored shapes."""

import random
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise

import pytest

from roadlag.operators import map_matching, tiles
from roadlag.plans.matching import match_runs_to_roads
from roadlag.plans.network import match_shapes_to_roads
from roadlag.plans.reports import publish_detour_hotspots
from roadlag.queries import matching, network, sql
from roadlag.storage.paths import materialize
from tests.brute_force import line_metres, metres_to_line, to_coordinates
from tests.builders import (
    LonLat,
    at,
    edge,
    make_dataframe,
    make_report,
    response,
    make_road,
    shape,
    make_trip,
)
from tests.compare import collect_sorted
from tests.shuffles import count_shuffled_rows

LOOP = [
    (0, 0),
    (1, 0),
    (2, 0),
    (2, 1),
    (2, 2),
    (3, 2),
    (3, 1),
    (2, 1),
    (1, 1),
    (1, 2),
    (1, 3),
    (1, 2),
    (0, 2),
]


def _grid_to_lon_lat(x: float, y: float) -> LonLat:
    return round(-77 + 0.002 * x, 6), round(38.9 + 0.0016 * y, 6)


# Streets 0 to 4 run east and avenues 10 to 14 north, with a vertex in the middle of each block.
GRID = [
    make_road(
        y,
        [_grid_to_lon_lat(n / 2, y) for n in range(9)],
        name=f"Street {y}",
        type="primary",
    )
    for y in range(5)
]
GRID += [
    make_road(10 + x, [_grid_to_lon_lat(x, n / 2) for n in range(9)]) for x in range(5)
]
GRID += [
    make_road(
        99,
        [_grid_to_lon_lat(0.2, 0.05), _grid_to_lon_lat(0.9, 0.05)],
        name="Unconnected footway",
    )
]


def _make_trace(
    waypoints: list[tuple[int, int]], noise: float = 0.02, per_block: int = 3
) -> list[LonLat]:
    rng = random.Random(6)
    exact_points = [
        (x + (u - x) * n / per_block, y + (v - y) * n / per_block)
        for (x, y), (u, v) in pairwise(waypoints)
        for n in range(per_block)
    ]
    return [
        _grid_to_lon_lat(rng.gauss(x, noise), rng.gauss(y, noise))
        for x, y in [*exact_points, waypoints[-1]]
    ]


def _blocks(waypoints: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Return the expected edges as (edge_seq_num, way_id, start_point_num, end_point_num) tuples."""
    segments = enumerate(pairwise(waypoints))
    return [
        (n, y, 2 * x, 2 * u) if y == v else (n, 10 + x, 2 * y, 2 * v)
        for n, ((x, y), (u, v)) in segments
    ]


def _match_trace(spark, points: list[LonLat], roads: list[dict], **settings: float):
    points_df = make_dataframe(
        spark,
        "id int, seq int, lon double, lat double",
        [(1, n, *point) for n, point in enumerate(points)],
    )
    index_df = materialize(
        tiles.road_items(make_dataframe(spark, "roads", roads * 2)), "index"
    )
    return map_matching.match_traces(
        points_df, index_df, ["id"], replace(map_matching.SHAPE_SETTINGS, **settings)
    )


def _path(
    spark, points: list[LonLat], roads: list[dict], **settings: float
) -> list[tuple]:
    moves_df = _match_trace(spark, points, roads, **settings)
    return collect_sorted(
        map_matching.build_path_edges(moves_df, ["id"]),
        "edge_seq_num",
        "way_id",
        "start_point_num",
        "end_point_num",
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"piece_points": 7, "overlap_points": 5}],
    ids=["whole", "in pieces"],
)
def test_recovers_noisy_path_with_loop_and_u_turn(spark, settings):
    assert _path(spark, _make_trace(LOOP), GRID, **settings) == _blocks(LOOP)


def test_bridges_trace_gaps_and_ignores_outliers(spark):
    waypoints = [(x, 1) for x in range(5)]
    points = _make_trace(waypoints)
    assert _path(
        spark, [*points[:2], _grid_to_lon_lat(0.5, 2), *points[2:4], *points[-2:]], GRID
    ) == _blocks(waypoints)


def test_missing_road_splits_path_instead_of_forcing_detour(spark):
    roads = [
        *GRID[1:],
        make_road(0, [_grid_to_lon_lat(0, 0), _grid_to_lon_lat(1, 0)]),
        make_road(7, [_grid_to_lon_lat(1.3, 0), _grid_to_lon_lat(2, 0)]),
    ]
    assert _path(spark, _make_trace([(0, 0), (1, 0), (2, 0)], noise=0), roads) == [
        (0, 0, 0, 1),
        (1, 7, 0, 1),
    ]


def test_routes_across_ten_kilometre_gap_and_ignores_null_island_point(spark):
    highway = [
        make_road(n, [_grid_to_lon_lat(n, 0), _grid_to_lon_lat(n + 1, 0)])
        for n in range(62)
    ]
    points = [
        _grid_to_lon_lat(0.1, 0),
        _grid_to_lon_lat(0.9, 0),
        (0.0, 0.0),
        _grid_to_lon_lat(61.1, 0),
        _grid_to_lon_lat(61.9, 0),
    ]
    assert _path(spark, points, highway) == [(n, n, 0, 1) for n in range(62)]


def test_chunked_and_unchunked_matching_choose_same_parallel_road(spark):
    roads = [
        make_road(way_id, [_grid_to_lon_lat(x, y) for x in range(111)])
        for way_id, y in ((1, 0), (2, 0.06))
    ]
    points = [
        _grid_to_lon_lat(n / 10, 0.028 if n < 970 else 0.031) for n in range(1100)
    ]
    assert _path(spark, points[970:], roads) == [(0, 2, 97, 110)]
    assert (
        _path(spark, points, roads)
        == _path(spark, points, roads, piece_points=2000)
        == [(0, 1, 0, 110)]
    )


def test_prunes_long_segment_barely_covered_by_shape(spark):
    roads = [
        make_road(1, [_grid_to_lon_lat(-6, 0), _grid_to_lon_lat(0, 0)]),
        make_road(2, [_grid_to_lon_lat(0, 0), _grid_to_lon_lat(1, 0)]),
    ]
    assert (
        _path(spark, [_grid_to_lon_lat(-3, 0), _grid_to_lon_lat(-2.77, 0)], roads) == []
    )
    assert _path(
        spark, [_grid_to_lon_lat(x, 0) for x in (-0.3, 0.3, 0.6, 1)], roads
    ) == [(0, 2, 0, 1)]
    pruned_df = map_matching.get_pruned_moves(
        _match_trace(
            spark, [_grid_to_lon_lat(-3, 0), _grid_to_lon_lat(-2.77, 0)], roads
        ),
        ["id"],
    )
    assert collect_sorted(pruned_df, "way_id", "point_num") == [(1, 0)]


def _match_routes(
    spark, routes: list[list[tuple[int, int]]], roads: list[dict]
) -> list[tuple]:
    rows = [
        (trace_id, n, *point)
        for trace_id, waypoints in enumerate(routes)
        for n, point in enumerate(_make_trace(waypoints))
    ]
    points_df = make_dataframe(spark, "id int, seq int, lon double, lat double", rows)
    index_df = materialize(
        tiles.road_items(make_dataframe(spark, "roads", roads)), "index"
    )
    moves_df = map_matching.match_traces(
        points_df, index_df, ["id"], map_matching.TRACK_SETTINGS
    )
    edges_df = map_matching.build_path_edges(moves_df, ["id"])
    return sorted(
        collect_sorted(
            edges_df, "id", "edge_seq_num", "way_id", "start_point_num", "end_point_num"
        )
    )


def test_roads_are_not_reshuffled_per_trace(spark):
    waypoints, actual = [(0, 1), (1, 1), (2, 1)], []
    dense_road = make_road(50, [_grid_to_lon_lat(n / 250, 1.5) for n in range(501)])
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            _match_routes(spark, [waypoints] * 100, [*GRID, dense_road])
        ),
    )
    assert actual == [
        (trace_id, *block) for trace_id in range(100) for block in _blocks(waypoints)
    ]
    assert n_shuffled < 100 * 500 / 2


def test_splitting_dense_area_into_batches_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(map_matching, "_BATCH_POINTS", 30)
    routes = [[(x, y) for x in range(5)] for y in range(1, 5)] * 3
    expected = [
        (trace_id, *block)
        for trace_id, waypoints in enumerate(routes)
        for block in _blocks(waypoints)
    ]
    assert _match_routes(spark, routes, GRID) == expected


def test_job_writes_edges_line_and_points_and_skips_processed_shapes(
    warehouse_of, stopped_before
):
    waypoints = [(0, 1), (1, 1), (1, 0)]
    points = [*_make_trace(waypoints, noise=0, per_block=2), (0.0, 0.0)]
    shapes = [
        row
        for shape_id in ("new", "stored", "answered")
        for row in shape(shape_id, *points)
    ]
    warehouse = warehouse_of(
        roads=GRID,
        shapes=shapes + shape("at sea", (1, 1), (1.001, 1)) + shape("dot", points[0]),
        matched_ways=[edge("stored", 0, 1, *points)],
        match_responses=[response("answered", "error", kind="steps")],
    )
    with stopped_before("matched_ways"):
        match_shapes_to_roads(warehouse)
    assert match_shapes_to_roads(warehouse).count() == 2
    paths_before_rerun = warehouse.table("matched_point").paths()
    assert match_shapes_to_roads(warehouse).count() == 0
    assert warehouse.table("matched_point").paths() == paths_before_rerun

    edges_df = warehouse.read("matched_ways").filter("shape_id != 'stored'")
    columns = [
        "shape_id",
        "edge_seq_num",
        "names",
        "road_class",
        "begin_shape_index",
        "end_shape_index",
        "end_heading",
    ]
    assert collect_sorted(edges_df, *columns) == [
        ("new", 0, "Street 1", "primary", 0, 2, 90),
        ("new", 1, None, None, 2, 4, 180),
    ]
    assert collect_sorted(warehouse.read("matched_shape")) == [
        ("new", n, *point) for n, point in enumerate(points[:-1])
    ]
    matched_points_df = warehouse.read("matched_point").filter(
        "shape_pt_sequence % 2 = 1"
    )
    assert collect_sorted(
        matched_points_df,
        "shape_id",
        "shape_pt_sequence",
        "type",
        "edge_index",
        "round(distance_along_edge, 3)",
    ) == [
        ("at sea", 1, "unmatched", None, None),
        ("new", 1, "matched", 0, 0.5),
        ("new", 3, "matched", 1, 0.5),
        ("new", 5, "unmatched", None, None),
    ]
    assert collect_sorted(warehouse.read("map_matched_shapes")) == [
        ("at sea",),
        ("new",),
    ]


def test_matches_detours_and_runs_without_shape_to_roads_travelled(warehouse_of):
    planned = [(x, 1) for x in range(5)]
    detour = [(0, 1), (1, 1), (1, 2), (2, 2), (3, 2), (3, 1), (4, 1)]
    tracks = {
        1: _make_trace(planned),
        2: _make_trace(detour, noise=0, per_block=2),
        3: _make_trace(LOOP),
    }
    warehouse = warehouse_of(
        roads=GRID,
        trips=[make_trip(1, "S"), make_trip(2, "S"), make_trip(3, "unmatched")],
        matched_ways=[edge("S", 0, 1, _grid_to_lon_lat(0, 1), _grid_to_lon_lat(4, 1))],
        bus_position=[
            make_report(run_id, 20 * n, *point)
            for run_id, points in tracks.items()
            for n, point in enumerate(points)
        ]
        + [make_report(3, 30, 0, 0), make_report(3, 31, None, None)],
    )
    paths_df = match_runs_to_roads(warehouse)
    assert collect_sorted(
        paths_df,
        "run_id",
        "started_at",
        "reason",
        "edge_seq_num",
        "way_id",
        "start_point_num",
        "end_point_num",
    ) == [
        *((2, at(40), "detour", *block) for block in _blocks(detour[1:-1])),
        *((3, at(0), "no_shape", *block) for block in _blocks(LOOP)),
    ]
    ranked_df = publish_detour_hotspots(warehouse)
    assert collect_sorted(
        ranked_df,
        "route_id",
        "place",
        "way_id",
        "name",
        "n_runs",
        "n_detours",
        "round(detour_km, 3)",
    ) == [
        ("R", 1, 2, "Street 2", 1, 1, 0.347),
        ("R", 2, 11, None, 1, 1, 0.178),
        ("R", 3, 13, None, 1, 1, 0.178),
    ]
    assert set(
        collect_sorted(match_runs_to_roads(warehouse, min_detour_reports=8), "reason")
    ) == {("no_shape",)}
    assert (
        collect_sorted(warehouse.read("unmatched_strays"), "run_id", "reason")
        == [(2, "detour")] * 7
    )


def test_find_unmatched_tracks_shuffles_reports_only_by_trip_cell_and_run(spark):
    points = [_grid_to_lon_lat(n / 25, 2 if 40 <= n < 43 else 1) for n in range(100)]
    reports = [
        make_report(run_id, 20 * n, *point)
        for run_id in range(10)
        for n, point in enumerate(points)
    ]
    tracks_df = map_matching.find_unmatched_tracks(
        make_dataframe(spark, "bus_position", reports),
        make_dataframe(
            spark, "trips", [make_trip(run_id, "S") for run_id in range(10)]
        ),
        make_dataframe(
            spark,
            "matched_ways",
            [edge("S", 0, 1, _grid_to_lon_lat(0, 1), _grid_to_lon_lat(4, 1))],
        ),
    )
    actual = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted(tracks_df, "run_id", "seq", "datetime", "is_stray")
        ),
    )
    assert sorted(actual) == [
        (run_id, n, at(20 * (39 + n)), 0 < n < 4)
        for run_id in range(10)
        for n in range(5)
    ]
    assert n_shuffled < 3.5 * len(reports)


@pytest.fixture(scope="module")
def ways(duck) -> dict[int, list[list[LonLat]]]:
    return {
        way_id: [to_coordinates(line) for line in lines or []]
        for way_id, lines in duck.sql("SELECT way_id, the_geom FROM roads").fetchall()
    }


def _validate_and_collect_paths(
    edges_df, ways, *key_columns: str
) -> dict[tuple, list[list[LonLat]]]:
    """Assert the edge invariants and return the ordered edge geometries for each trace."""
    way_ids_by_vertex = defaultdict(set)
    for way_id, lines in ways.items():
        for vertex in (vertex for vertices in lines for vertex in vertices):
            way_ids_by_vertex[vertex].add(way_id)
    paths = defaultdict(list)
    for row in edges_df.orderBy("edge_seq_num").collect():
        step = 1 if row.start_point_num < row.end_point_num else -1
        vertices = [
            ways[row.way_id][row.line_num][n]
            for n in range(row.start_point_num, row.end_point_num + step, step)
        ]
        path = paths[tuple(row[column] for column in key_columns)]
        assert row.edge_seq_num == len(path) and len(vertices) > 1
        assert all(len(way_ids_by_vertex[vertex]) == 1 for vertex in vertices[1:-1])
        assert row.length == pytest.approx(line_metres(vertices) / 1000)
        path.append(vertices)
    connected_flags = [
        line[-1] == next_line[0]
        for path in paths.values()
        for line, next_line in pairwise(path)
    ]
    assert sum(connected_flags) >= 0.9 * len(connected_flags) > 0
    return paths


def test_stored_shape_paths_are_connected_and_within_distance_and_length_tolerances(
    spark, data, duck, ways
):
    paths = _validate_and_collect_paths(
        network.match_shapes_to_roads(spark, data), ways, "shape_id"
    )
    pending_shapes = duck.sql(f"""
        SELECT shape_id, line FROM ({sql.load_sql("prepare_shape_lines")})
        WHERE n_points > 1
            AND shape_id NOT IN (SELECT shape_id FROM matched_ways UNION SELECT shape_id FROM match_responses)
    """).fetchall()
    assert set(paths) <= {(shape_id,) for shape_id, _ in pending_shapes}
    n_matched = n_missed = 0
    for shape_id, line_text in pending_shapes:
        path, points = paths[(shape_id,)], to_coordinates(line_text)
        assert sum(map(line_metres, path)) <= 1.1 * line_metres(points) + 400
        for point in points:
            if any(metres_to_line(point, line) <= 25 for line in path):
                n_matched += 1
            else:
                n_missed += any(
                    metres_to_line(point, line) <= 15
                    for lines in ways.values()
                    for line in lines
                )
    assert n_matched >= 0.97 * (n_matched + n_missed)


def test_stored_run_paths_are_close_to_reported_positions(spark, data, duck, ways):
    paths = _validate_and_collect_paths(
        matching.match_runs_to_roads(spark, data),
        ways,
        "run_id",
        "started_at",
        "reason",
    )
    assert {reason for *_, reason in paths} == {"detour", "no_shape"}
    points_by_run = dict(
        duck.sql(
            "SELECT run_id, list((lon, lat)) FROM bus_position WHERE lon != 0 AND lat != 0 GROUP BY ALL"
        ).fetchall()
    )
    distances = [
        min(metres_to_line(point, line) for line in path)
        for (run_id, _, reason), path in paths.items()
        if reason == "no_shape"
        for point in points_by_run[run_id]
    ]
    assert sum(distance <= 30 for distance in distances) >= 0.9 * len(distances)
