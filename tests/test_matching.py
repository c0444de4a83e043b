"""Tests for snapping, edge interpolation and match table jobs, using a street small enough to verify by hand."""

import re

import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.operators import snapping
from roadlag.operators.activity import pending_runs
from roadlag.operators.edges import edge_ranges
from roadlag.operators.runs import compute_run_spans
from roadlag.plans import matching
from roadlag.plans.matching import (
    backfill_way_ranges,
    match_positions,
    match_runs,
    rematch_late_reports,
)
from roadlag.plans.network import (
    get_current_ranges,
    prepare_route_network,
    store_ranges,
)
from roadlag.storage.warehouse import Warehouse
from tests import main_street
from tests.builders import (
    BASE_TIME,
    make_edge_response_body,
    at,
    edge,
    make_dataframe,
    make_match,
    make_report,
    response,
    make_road,
    shape,
    make_trip,
)
from tests.compare import collect_sorted
from tests.main_street import VERTICES
from tests.shuffles import count_input_rows

DAY_WINDOW = TimeWindow.of_day(BASE_TIME.date())


def test_snaps_reports_and_interpolates_skipped_edges(warehouse_of):
    new_matches = match_positions(warehouse_of(**main_street.TABLES), DAY_WINDOW)
    columns = [
        "run_id",
        "datetime",
        "edge_seq_num",
        "deviation",
        "dist_meters",
        "interp",
        "round(trip_dist_pct, 4)",
    ]
    assert collect_sorted(new_matches, *columns) == [
        (1, at(0), 0, 0, 12, 0, 0.2493),
        (1, at(30), 0, 2, 12, 0, 0.9971),
        (1, at(30), 1, 2, None, 1, 0.9971),
        (1, at(30), 2, 2, None, 1, 0.9971),
        (1, at(60), 3, 3, 12, 0, 1.2464),
        (1, at(90), 3, 2, 78, 0, 1.4957),
        (1, at(120), None, 9, None, 0, 1.4957),
        (2, at(600), 0, -5, 12, 0, 0.2493),
        (2, at(630), 0, 2, 12, 0, 0.7479),
        (2, at(630), 1, 2, None, 1, 0.7479),
        (2, at(660), 2, 2, 12, 0, 0.9971),
        (2, at(690), 3, 5, 12, 0, 1.2464),
    ]
    attributes = [
        "way_id",
        "start_point_num",
        "end_point_num",
        "speed",
        "begin_heading",
        "weighted_grade",
    ]
    assert set(collect_sorted(new_matches.filter("edge_seq_num = 1"), *attributes)) == {
        (100, 1, 2, 40, 90, 1.5)
    }


def test_handles_ties_sequence_gaps_backward_jumps_and_unmatched_reports(warehouse_of):
    seq_nums = [0, 5, 2_000_000_000, 2_000_000_001]
    edges = [
        row | {"edge_seq_num": seq_num}
        for row, seq_num in zip(main_street.EDGES, seq_nums)
    ]
    lons = [-77.038, -77.033, -77.039, None, -77.033, 0]
    reports = [make_report(1, n, lon, 38.9) for n, lon in enumerate(lons)] + [
        make_report(2, 0, -77.038, 38.9)
    ]
    warehouse = warehouse_of(
        matched_ways=edges * 2,
        bus_position=reports,
        trips=[make_trip(1, "S"), make_trip(2, "unmatched")],
    )
    assert collect_sorted(
        match_positions(warehouse, DAY_WINDOW),
        "run_id",
        "second(datetime)",
        "edge_seq_num",
        "shape_id",
        "dist_meters",
    ) == [
        (1, 0, seq_nums[0], "S", 0),
        (1, 0, seq_nums[1], "S", None),
        (1, 0, seq_nums[2], "S", None),
        (1, 1, seq_nums[3], "S", 0),
        (1, 2, seq_nums[0], "S", 0),
        (1, 3, None, None, None),
        (1, 4, seq_nums[3], "S", 0),
        (1, 5, None, None, None),
        (2, 0, None, None, None),
    ]


def test_without_broadcast_shuffles_reports_twice_and_never_shuffles_candidates(
    spark, warehouse_of, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse.scratch(
        session, str(warehouse_of(**main_street.TABLES).source.folder)
    )
    runs = make_dataframe(
        session, "run_id bigint, shape_id string, route_id string", [(1, "S", "R")]
    )
    match_runs(warehouse, warehouse.read("bus_position"), runs, 50).explain("formatted")
    plan = capsys.readouterr().out
    exchanges = re.findall(r"\) Exchange\nInput.*deviation.*", plan)
    assert len(exchanges) == 2 and not any(
        re.search("dist_meters|from_lon", columns) for columns in exchanges
    )
    assert not re.search(r"Left keys.*shape_id.*(cell_x|place)", plan)


def test_salting_skewed_shapes_does_not_change_matches(
    warehouse_of, tiny_data, monkeypatch
):
    warehouse = warehouse_of(tiny_data)
    reports = warehouse.read("bus_position")
    runs = pending_runs(reports, reports.limit(0), warehouse.read("trips"))
    expected = collect_sorted(match_runs(warehouse, reports, runs, 50))
    monkeypatch.setattr(snapping, "RUNS_PER_SHARE", 2)
    assert collect_sorted(match_runs(warehouse, reports, runs, 50)) == expected != []


def test_reuses_stored_ranges_and_matched_runs_until_stale(warehouse_of, monkeypatch):
    warehouse = warehouse_of(**main_street.TABLES)
    store_ranges(warehouse)
    assert all(
        "/edge_ranges/" in path for path in get_current_ranges(warehouse).inputFiles()
    )
    match_positions(warehouse, TimeWindow(at(0), at(300)))

    captured_matches = []
    monkeypatch.setattr(
        matching,
        "pending_runs",
        lambda *args: captured_matches.append(args[1]) or pending_runs(*args),
    )
    assert set(collect_sorted(match_positions(warehouse, DAY_WINDOW), "run_id")) == {
        (2,)
    }
    assert all("/matched_runs/" in path for path in captured_matches[0].inputFiles())

    warehouse.table("bus_position_match").replace(
        warehouse.read("bus_position_match").filter("run_id = 2")
    )
    warehouse.table("roads").replace(warehouse.read("roads").limit(0))
    assert set(
        collect_sorted(
            match_positions(warehouse, DAY_WINDOW), "run_id", "start_point_num"
        )
    ) == {(1, None)}


def test_daily_matching_scans_existing_matches_once_and_never_rereads_new_ones(
    spark, warehouse_of
):
    existing_matches = [make_match(7, -86_400 + n, 0, 100) for n in range(3000)]
    reports = [make_report(1, n, -77.0395, 38.9001) for n in range(1000)]
    warehouse = warehouse_of(
        **main_street.TABLES | {"bus_position": reports},
        bus_position_match=existing_matches,
    )
    rows_read = count_input_rows(spark, lambda: match_positions(warehouse, DAY_WINDOW))
    assert 0 <= rows_read - len(existing_matches) - 2 * len(reports) < 500


@pytest.mark.parametrize("window", [DAY_WINDOW, TimeWindow(at(0), at(30_000))])
def test_run_spans_agree_with_stored_matches_for_irregular_reports(
    warehouse_of, window
):
    irregular_reports = [
        make_report(3, 0, None, None),
        make_report(3, 30_000, None, None),
        make_report(4, 0, 0.0, 0.0),
        make_report(5, 0, 0.0, 0.0),
    ]
    irregular_reports.append(make_report(1, 5, -77.0395, 38.9001) | {"run_id": None})
    tables = {
        "bus_position": main_street.REPORTS + irregular_reports * 2,
        "trips": [make_trip(n, "S") for n in (1, 2, 3, 5)] * 2,
    }
    warehouse = warehouse_of(
        **main_street.TABLES | tables,
        bus_position_match=[make_match(5, -86_400, None, None)] * 2,
    )
    match_positions(warehouse, window)
    spans = warehouse.table("matched_runs")
    columns = ["run_id", "first_day", "last_day", "string(sort_array(days))"]
    assert spans.holds(warehouse.state_of("bus_position_match"))
    assert collect_sorted(spans.read(), *columns) == collect_sorted(
        compute_run_spans(warehouse.read("bus_position_match")), *columns
    )
    assert collect_sorted(spans.read(), "run_id") == [(1,), (2,), (3,), (5,)]


def test_aggregates_reports_by_run_before_joining_small_match_table(
    warehouse_of, capsys
):
    warehouse = warehouse_of(
        **main_street.TABLES, bus_position_match=[make_match(2, 600, 0, 100)]
    )
    pending_runs(
        *map(warehouse.read, ("bus_position", "bus_position_match", "trips"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Join [run_id") < plan.index("partial_min(scheduled_trip_id")


def test_pending_runs_excludes_matched_runs_and_selects_min_shape_id(spark):
    reports = make_dataframe(
        spark,
        "bus_position",
        [
            make_report(run_id, seconds, None, None)
            for run_id in (1, 2, 3, 4, 5)
            for seconds in (0, 9)
        ],
    )
    matches = make_dataframe(
        spark, "bus_position_match", [make_match(2, -99_999, None, None)]
    )
    candidate_trips = [
        make_trip(1, "9", "A"),
        make_trip(1, "10", "C"),
        make_trip(1, "10", "B"),
        make_trip(1, "1", None),
    ]
    trips = make_dataframe(
        spark,
        "trips",
        [*candidate_trips, make_trip(2, "S"), make_trip(3, None), make_trip(4, "S")]
        * 2,
    )
    assert collect_sorted(pending_runs(reports, matches, trips)) == [
        (1, 1, "10", "B", 2),
        (4, 4, "S", "R", 2),
    ]
    assert collect_sorted(
        pending_runs(reports, matches, trips, route_id="R"), "run_id"
    ) == [(4,)]


def test_matching_is_atomic_and_idempotent(warehouse_of, stopped_before):
    warehouse = warehouse_of(
        **main_street.TABLES, bus_position_match=[make_match(2, 600, 0, 100)]
    )
    with stopped_before("bus_position_match"):
        match_positions(warehouse, DAY_WINDOW)
    assert warehouse.read("bus_position_match").count() == 1
    assert [match_positions(warehouse, DAY_WINDOW).count() for _ in range(2)] == [7, 0]
    assert warehouse.read("bus_position_match").count() == 8


def test_rematching_late_reports_equals_full_recompute(
    spark, warehouse_of, stopped_before
):
    late_reports = [
        make_report(1, 45, -77.037, 38.9001, 4),
        make_report(1, 30_000, -77.033, 38.9, 1),
    ]
    warehouse = warehouse_of(
        **main_street.TABLES, bus_position_match=[make_match(7, -86_400, 0, 100)] * 2
    )
    matches = warehouse.table("bus_position_match")
    match_positions(warehouse, DAY_WINDOW)
    other_run_rows = collect_sorted(
        matches.replace(matches.read()).filter("run_id != 1")
    )
    warehouse.table("bus_position").append(
        make_dataframe(spark, "bus_position", late_reports)
    )

    with stopped_before("bus_position_match"):
        rematch_late_reports(warehouse)
    assert matches.read().count() == 14
    new_matches = rematch_late_reports(warehouse)
    assert collect_sorted(new_matches, "datetime", "edge_seq_num", "interp") == [
        (at(45), 1, 0),
        (at(45), 2, 1),
        (at(30_000), 3, 0),
    ]
    assert rematch_late_reports(warehouse).count() == 0
    assert collect_sorted(matches.read().filter("run_id != 1")) == other_run_rows

    rematched_rows = collect_sorted(matches.read().filter("run_id = 1"))
    matches.replace(matches.read().filter("run_id != 1"))
    assert (
        collect_sorted(match_positions(warehouse, TimeWindow(at(0), at(30_000))))
        == rematched_rows
    )


def test_edge_ranges_resolves_each_endpoint_independently(spark):
    roads = [
        make_road(
            1,
            [(0.0, 0.0), (0.00199, 0.0), (0.00199, 0.0), (0.004, 0.0)],
            [(0.00201, 0.0), (0.00401, 0.0)],
        )
    ]
    edges = [
        edge("S", 0, 1, (0.002, 0.0), (-0.000099, 0.000099)),
        edge("S", 1, 1, (0.0, 0.0001), (0.004009, 0.0)),
        edge("S", 2, 2, (0.0, 0.0)),
        edge("S", 3, None, (0.0, 0.0)),
    ]
    ranges = edge_ranges(
        make_dataframe(spark, "matched_ways", edges * 2),
        make_dataframe(spark, "roads", roads * 2),
    )
    assert collect_sorted(
        ranges,
        "edge_seq_num",
        "start_line_num",
        "start_point_num",
        "end_line_num",
        "end_point_num",
    ) == [
        (0, 0, 1, 0, 0),
        (1, None, None, 1, 1),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_backfill_overwrites_stale_ranges_and_preserves_all_rows(
    warehouse_of, stopped_before
):
    existing_matches = [
        make_match(1, n, 1, way_id, start_point_num=8, end_point_num=9, speed=3)
        for n, way_id in ((0, 100), (0, 100), (1, 7))
    ]
    warehouse = warehouse_of(**main_street.TABLES, bus_position_match=existing_matches)
    with stopped_before("bus_position_match"):
        backfill_way_ranges(warehouse)
    assert (
        collect_sorted(warehouse.read("bus_position_match"), "start_point_num")
        == [(8,)] * 3
    )
    for _ in range(2):
        backfill_way_ranges(warehouse)
        actual = collect_sorted(
            warehouse.read("bus_position_match"),
            "way_id",
            "start_point_num",
            "end_point_num",
            "speed",
        )
        assert actual == [(7, None, None, 3), (100, 1, 2, 3), (100, 1, 2, 3)]


def test_network_preparation_reruns_only_incomplete_or_stale_stages(
    warehouse_of, stopped_before
):
    warehouse = warehouse_of(
        **{
            **main_street.TABLES,
            "shapes": shape("S", *VERTICES)
            + shape("T", *VERTICES)
            + shape("U", (None, None)),
        },
        stops=[{"stop_lon": -77.036, "stop_lat": 38.9001}],
        match_responses=[
            response("T", make_edge_response_body(VERTICES, (100, 0, 2), (300, 2, 4)))
        ],
    )
    lines = warehouse.table("matching_lines")
    ranges = warehouse.table("edge_ranges")

    def prepare_network() -> list[tuple]:
        return collect_sorted(
            prepare_route_network(warehouse, warehouse.read("match_responses"))
        )

    with stopped_before("edge_ranges"):
        prepare_network()
    completed_stage_paths = lines.paths(), warehouse.table("road_points").paths()
    assert prepare_network() == [
        ("S", 4, "stored", 4, 4, 2, pytest.approx(0.692)),
        ("T", 4, "response", 2, 1, 2, 0),
        ("U", 0, "none", 0, 0, 0, 0),
    ]
    assert (
        lines.paths(),
        warehouse.table("road_points").paths(),
    ) == completed_stage_paths

    range_paths = ranges.paths()
    warehouse.table("stops").replace(warehouse.read("stops").limit(0))
    assert prepare_network()[0][:2] == ("S", 5)
    assert ranges.paths() == range_paths
