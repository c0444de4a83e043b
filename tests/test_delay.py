"""Tests for delay changes, hotspots and vehicle spacing, using inputs small enough to verify by hand."""

import json

import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.functions.text import format_line
from roadlag.operators import audits, delay, headways, hotspots
from roadlag.plans.reports import daily_delay_report
from roadlag.schemas import LINE
from roadlag.storage.warehouse import TEXT_LINES
from tests import main_street
from tests.brute_force import text_of
from tests.builders import (
    BASE_TIME,
    make_edge_response_body,
    at,
    edge,
    make_dataframe,
    make_line,
    make_match,
    response,
    make_road,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.main_street import VERTICES

RANGE_SCHEMA = "shape_id string, edge_seq_num bigint, way_id bigint, start_point_num int, end_point_num int"
CHANGE_SCHEMA = (
    "way_id bigint, start_point_num int, end_point_num int, deviation_change double"
)


def _make_duplicated_matches(spark, *rows: dict):
    """Build a matches DataFrame with every row duplicated, since duplicates must not affect results."""
    return make_dataframe(spark, "bus_position_match", list(rows) * 2)


def test_edge_delay_change_is_end_deviation_minus_start_deviation(spark):
    end_deviations = {1: -10, 2: -3, 3: 2, 4: None}
    rows = [
        make_match(run_id, seconds, 0, 100, deviation)
        for run_id, end in end_deviations.items()
        for seconds, deviation in enumerate([-5, 99, end])
    ]
    changes_df = delay.edge_delay_changes(
        _make_duplicated_matches(
            spark, *rows, make_match(5, 0, 0, 100), make_match(6, 0, 0, None)
        )
    )
    assert collect_sorted(changes_df, "run_id", "deviation_change") == [
        (1, -5),
        (2, 2),
        (3, 7),
        (4, None),
        (5, None),
    ]


def test_way_delay_change_ends_at_next_range_on_same_way(spark):
    ranges_df = make_dataframe(
        spark,
        RANGE_SCHEMA,
        [
            ("S", 0, 100, 0, 1),
            ("S", 1, 100, 1, 2),
            ("S", 2, 100, 2, 3),
            ("S", 9, 100, 0, 1),
        ],
    )
    visits_by_run = {
        1: [(0, 1), (1, 2), (1, 4), (1, 8), (2, 16)],
        # Run 2 revisits its first range, so that range's end deviation comes from the range in between.
        2: [(0, 1), (0, 2), (1, 4), (9, 8)],
        3: [(5, 1), (6, 2), (7, 4)],
    }
    rows = [
        make_match(run_id, n, edge_seq_num, 100, deviation)
        for run_id, visits in visits_by_run.items()
        for n, (edge_seq_num, deviation) in enumerate(visits)
    ]
    changes_df = delay.way_delay_changes(
        _make_duplicated_matches(spark, *rows), ranges_df
    )
    assert collect_sorted(
        changes_df, "run_id", "edge_seq_num", "start_point_num", "deviation_change"
    ) == [
        (1, 0, 0, 1),
        (1, 1, 1, 6),
        (1, 2, 2, None),
        (2, 0, 0, 3),
        (2, 1, 1, 4),
        (3, 5, None, 3),
    ]
    cumulative_df = delay.cumulative_delay(changes_df).filter("run_id = 1")
    assert collect_sorted(cumulative_df, "edge_seq_num", "cumulative_change") == [
        (0, 1),
        (1, 7),
        (2, 7),
    ]


def test_trip_way_delay_combines_vehicles_and_is_zero_for_single_row(spark):
    matches_df = _make_duplicated_matches(
        spark,
        make_match(1, 0, 0, 100, 1),
        make_match(2, 5, 1, 100, 4),
        make_match(1, 9, 8, 200, 3),
        make_match(3, 0, 0, 100),
    )
    registry_df = make_dataframe(
        spark, "trip_run_vehicle", [(1, 70, BASE_TIME, "a"), (2, 70, BASE_TIME, "b")]
    )
    result_df = delay.trip_way_delay(
        matches_df,
        registry_df,
        make_dataframe(spark, "matched_ways", main_street.EDGES),
    )
    assert collect_sorted(
        result_df, "way_id", "deviation_change", "array_size(way_geom)"
    ) == [(100, 3, 2), (200, 0, None)]


def test_way_hotspot_requires_two_runs_and_positive_unrounded_mean(spark):
    changes_by_range = {
        (0, 1): [0.008, 0.0, None],
        (1, 0): [0.25, 0.0],
        (1, 2): [1.0, -1.0],
        (2, 1): [9.0, None],
        (3, 1): [1.0, 2.0],
    }
    changes_df = make_dataframe(
        spark,
        CHANGE_SCHEMA,
        [
            (1, *endpoints, value)
            for endpoints, values in changes_by_range.items()
            for value in values
        ],
    )
    roads_df = make_dataframe(
        spark, "roads", [make_road(1, VERTICES[:2], VERTICES[1:])] * 2
    )
    assert collect_sorted(
        hotspots.way_hotspots(changes_df, roads_df),
        "* EXCEPT (the_geom)",
        format_line("the_geom"),
    ) == [
        (1, 0, 1, 0.0, 2, text_of([VERTICES[:2]])),
        (1, 1, 0, 0.13, 2, text_of([VERTICES[1::-1]])),
        (1, 3, 1, 1.5, 2, text_of([VERTICES[:1:-1]])),
    ]
    assert collect_sorted(
        hotspots.way_hotspots(changes_df, roads_df, forward_only=True),
        "start_point_num",
    ) == [(0,)]


def test_edge_hotspot_requires_more_than_ten_runs(spark):
    rows = (
        [("S", 0, 1.0)] * 10 + [("S", 0, None)] + [("S", 1, 1.0), ("S", 99, 1.0)] * 11
    )
    changes_df = make_dataframe(
        spark, "shape_id string, edge_seq_num int, deviation_change double", rows
    )
    result_df = hotspots.find_edge_hotspots(
        changes_df, make_dataframe(spark, "matched_ways", main_street.EDGES)
    )
    assert collect_sorted(result_df, "edge_seq_num", "n_runs") == [(1, 11)]


def test_corridors_connect_hotspots_end_to_start_but_not_start_to_start(spark):
    endpoints_by_way = {
        5: (0, 1),
        3: (1, 2),
        4: (2, 3),
        9: (7, 2),
        1: (0, 8),
        2: (9, 8),
    }
    rows = [
        (way_id, 0, 1, 0.1, make_line((a, 0), (b, 0)))
        for way_id, (a, b) in endpoints_by_way.items()
    ]
    hotspots_df = make_dataframe(
        spark,
        f"{CHANGE_SCHEMA.replace('deviation_change', 'avg_deviation_change')}, the_geom {LINE}",
        rows,
    )
    actual = collect_sorted(
        hotspots.build_hotspot_corridors(hotspots_df),
        "way_id",
        "corridor_way_id",
        "n_hotspots",
        "corridor_change",
    )
    assert actual == [
        (1, 1, 1, 0.1),
        (2, 2, 1, 0.1),
        *[(way_id, 3, 4, 0.4) for way_id in (3, 4, 5, 9)],
    ]


def test_edge_entries_are_interpolated_by_distance_between_edge_midpoints(spark):
    lengths = {0: 0.2, 1: None, 3: 0.2, 4: 0.2, 5: 0.0, 6: None}
    edges_df = make_dataframe(
        spark,
        "matched_ways",
        [edge("S", n, 1, (0, 0), length=km) for n, km in lengths.items()] * 2,
    )
    reports = [(0, 0, 1), (40, 4, 9), (50, 2, 9), (60, 5, None), (70, 6, 9)]
    result_df = delay.edge_entries(
        _make_duplicated_matches(
            spark,
            *(
                make_match(1, seconds, edge_seq_num, 1, deviation)
                for seconds, edge_seq_num, deviation in reports
            ),
        ),
        edges_df,
    )
    expected = [(1, 10.0, 2.0), (3, 10.0, 2.0), (4, 30.0, 6.0), (6, 0.0, None)]
    assert_same_rows(
        result_df.select("edge_seq_num", "seconds_after", "deviation_gain"), expected
    )


def test_headways_span_hours_but_reset_at_midnight(spark):
    arrivals = [(2, 0), (1, 0), (1, 50), (3, 3 * 3600), (4, 7 * 3600)]
    headways_df = headways.compute_headways(
        _make_duplicated_matches(
            spark,
            *(make_match(run_id, seconds, 0, 100) for run_id, seconds in arrivals),
        )
    )
    assert collect_sorted(
        headways_df, "run_id", "previous_run_id", "headway_seconds"
    ) == [
        (1, None, None),
        (2, 1, 0),
        (3, 2, 10_800),
        (4, None, None),
    ]
    assert collect_sorted(
        headways.compute_headway_regularity(headways_df),
        "hour(hour_start)",
        "n_bunched",
        "expected_wait",
    ) == [
        (17, 1, None),
        (20, 0, 5400),
    ]


def test_vehicle_spacing_sums_stored_edges_even_if_matched_edge_is_missing(spark):
    rows = [
        make_match(1, 0, 3, 1),
        make_match(1, 59, 0, 1),
        make_match(2, 5, 2, 1),
        make_match(3, 5, 2, 1),
        make_match(4, 5, 70, 1),
    ]
    result_df = headways.compute_vehicle_spacing(
        _make_duplicated_matches(spark, *rows),
        make_dataframe(spark, "matched_ways", main_street.EDGES * 2),
    )
    expected = [(1, 2, 0.346), (2, 3, 0.0), (3, 4, 0.346), (4, None, None)]
    assert_same_rows(result_df.select("run_id", "leader_run_id", "gap_km"), expected)


def test_off_route_episode_requires_three_consecutive_unmatched_reports(spark):
    edge_seq_nums = [None, None, None, 1, None, None, 2, None, None, None, None, 5]
    episodes_df = audits.off_route_episodes(
        _make_duplicated_matches(
            spark,
            *(
                make_match(1, n, edge_seq_num, None, n)
                for n, edge_seq_num in enumerate(edge_seq_nums)
            ),
        )
    )
    assert collect_sorted(episodes_df) == [
        (1, at(0), at(2), 3, None, 1, None),
        (1, at(7), at(10), 4, 2, 5, 5),
    ]


@pytest.mark.parametrize("table", ["bus_position_match", "way_hotspots"])
def test_daily_report_builds_hotspots_from_response_after_interrupted_run(
    warehouse_of, stopped_before, table
):
    match_response = response(
        "S",
        make_edge_response_body(
            VERTICES, (100, 0, 1), (100, 1, 2), (200, 2, 3), (200, 3, 4)
        ),
    )
    warehouse = warehouse_of(
        **{**main_street.TABLES, "matched_ways": []}, match_responses=[match_response]
    )
    args = (
        warehouse,
        warehouse.read("match_responses"),
        BASE_TIME.date(),
        TimeWindow(at(0), at(7200)),
    )
    with stopped_before(table):
        daily_delay_report(*args)
    actual = daily_delay_report(*args).drop("the_geom").collect()
    assert actual == [(100, 0, 1, 4.5, 2), (200, 0, 1, 2.0, 2)]
    assert (
        warehouse.read("matched_ways").count(),
        warehouse.read("bus_position_match").count(),
    ) == (4, 12)
    features = [
        json.loads(row.value)
        for row in warehouse.table("way_hotspots_geojson", TEXT_LINES).read().collect()
    ]
    assert [feature["properties"] for feature in features] == [
        row.asDict() for row in actual
    ]
