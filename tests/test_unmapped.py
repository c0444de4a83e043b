"""Test clustering of off-road reports against a brute-force pairwise reference implementation."""

import random

import numpy as np

from roadlag.operators import unmapped
from roadlag.queries import network, sql
from tests.builders import at, make_dataframe, make_report, make_road
from tests.compare import assert_same_rows, collect_sorted

UNMATCHED_REPORT_SCHEMA = (
    "run_id bigint, datetime timestamp_ntz, lon double, lat double"
)


def _reference_clusters(off_road_reports: list[tuple]) -> list[tuple]:
    points = np.rint(np.array([row[2:] for row in off_road_reports]) * 1e6)
    adjacency = [
        set(np.flatnonzero(((points - point) ** 2).sum(axis=1) <= 219.43839**2))
        for point in points
    ]
    unvisited = {
        n
        for n, neighbours in enumerate(adjacency)
        if len({off_road_reports[neighbour][0] for neighbour in neighbours}) >= 3
    }
    cluster_stats = {}
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            cluster += adjacency[member] & unvisited
            unvisited -= adjacency[member]
        min_key = min(off_road_reports[member][:2] for member in cluster)
        run_ids = {off_road_reports[member][0] for member in cluster}
        cluster_stats |= dict.fromkeys(cluster, (*min_key, len(cluster), len(run_ids)))
    return [
        (*row, *cluster_stats.get(n, [None] * 4))
        for n, row in enumerate(off_road_reports)
    ]


def test_clustering_matches_reference_for_scattered_reports_depot_and_parked_bus(spark):
    rng = random.Random(8)
    points = [
        (rng.randint(1, 6), rng.randint(-2500, 2500), rng.randint(-2500, 2500))
        for _ in range(500)
    ]
    points += [
        (rng.randint(1, 99), rng.randint(0, 200), rng.randint(0, 200))
        for _ in range(300)
    ]
    points += [(7, rng.randint(3000, 3300), rng.randint(0, 300)) for _ in range(200)]
    points += [(8, 3400, 9), (9, 3500, 9)]
    points += [
        (1, 9000, 0),
        (2, 9219, 13),
        (3, 9000, 0),
        (1, 9000, 900),
        (2, 9219, 914),
        (3, 9000, 900),
    ]
    off_road_reports = [
        (run_id, at(n), x / 1e6, y / 1e6) for n, (run_id, x, y) in enumerate(points)
    ]
    expected = _reference_clusters(off_road_reports)
    assert_same_rows(
        unmapped.cluster_unmapped_sites(
            make_dataframe(spark, UNMATCHED_REPORT_SCHEMA, off_road_reports)
        ),
        expected,
    )
    assert [row[-1] for row in expected[-6:]] == [3, 3, 3, None, None, None]


def test_off_road_reports_have_gps_fix_and_are_out_of_range_of_all_roads(spark):
    roads = [make_road(1, [(1.0, 1.0), (1.1, 1.0)], [(2.0, 2.0)]), make_road(2)]
    points = [
        (1.05, 1.000731),
        (1.05, 1.000732),
        (2.000731, 2.000025),
        (2.000731, 2.000026),
        (0, 0),
        (None, 5),
        (0, 5),
    ]
    reports_df = make_dataframe(
        spark,
        "bus_position",
        [make_report(n, 0, *point) for n, point in enumerate(points)],
    )
    assert collect_sorted(
        unmapped.find_off_road_reports(
            reports_df, make_dataframe(spark, "roads", roads * 2)
        ),
        "run_id",
    ) == [(1,), (3,), (6,)]


def test_find_unmapped_roads_matches_reference_on_stored_reports(spark, data, duck):
    segments = duck.sql(
        f"SELECT a.lon, a.lat, b.lon, b.lat FROM ({sql.load_sql('parts/road_pieces')})"
    ).fetchall()
    x1, y1, x2, y2 = np.rint(np.array(segments) * 1e6).T
    dx, dy, off_road_reports = x2 - x1, y2 - y1, []
    squared_lengths = np.maximum(dx * dx + dy * dy, 1)
    for row in duck.sql(
        "SELECT run_id, datetime, lon, lat FROM bus_position WHERE abs(lon) + abs(lat) > 0"
    ).fetchall():
        x = round(row[2] * 1e6) - x1
        y = round(row[3] * 1e6) - y1
        fraction = np.clip((x * dx + y * dy) / squared_lengths, 0, 1)
        if ((x - fraction * dx) ** 2 + (y - fraction * dy) ** 2).min() > 731.4613**2:
            off_road_reports.append(row)
    assert_same_rows(
        network.find_unmapped_roads(spark, data), _reference_clusters(off_road_reports)
    )
