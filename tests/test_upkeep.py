"""Test region calibration, road updates, stored headways and job options on the synthetic main street dataset."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from roadlag.functions.clock import TimeWindow
from roadlag.plans.exports import export_road_animation, export_road_trajectories
from roadlag.plans.matching import (
    match_positions,
    match_runs,
    load_run_network,
    find_pending_runs,
)
from roadlag.plans.network import prepare_shape_lines
from roadlag.plans.reports import publish_daily_headways
from roadlag.plans.upkeep import apply_road_update, calibrate_regions
from roadlag.queries import files
from roadlag.storage.warehouse import TEXT_LINES
from tests import main_street
from tests.builders import (
    BASE_TIME,
    at,
    edge,
    make_extract,
    make_match,
    make_report,
    shape,
    make_trip,
)
from tests.compare import collect_sorted
from tests.main_street import EDGES, ROADS, VERTICES
from tests.shuffles import count_input_rows

DAY_WINDOW = TimeWindow.of_day(BASE_TIME.date())


def test_calibration_increases_scale_at_high_latitude_and_stores_only_selected_radius(
    warehouse_of,
):
    def make_street(lat: float) -> list[tuple[float, float]]:
        return [
            (10.2, lat),
            (10.2002, lat + 0.001),
            (10.2, lat + 0.002),
            (10.2, lat + 0.003),
        ]

    lats = {"south": 0.3, "north": 65.3}
    warehouse = warehouse_of(
        shapes=[
            row
            for shape_id, lat in lats.items()
            for row in shape(shape_id, *make_street(lat))
        ]
        + shape("idle", (-0.5, -0.5)),
        stops=[{"stop_lon": 10.2002, "stop_lat": lat + 0.003} for lat in lats.values()],
        matched_ways=[
            edge(shape_id, 0, 1, (10.2, lat), (10.2, lat + 0.003))
            for shape_id, lat in lats.items()
        ],
        trips=[make_trip(run_id, shape_id) for run_id, shape_id in enumerate(lats)],
        bus_position=[
            make_report(run_id, 0, 10.201, lat + 0.001)
            for run_id, lat in enumerate(lats.values())
        ],
    )
    result_df = calibrate_regions(warehouse, DAY_WINDOW)
    columns = [
        "shape_id",
        "radius_meters",
        "n_points",
        "n_simple",
        "n_reports",
        "n_snapped",
        "max_dist_meters",
    ]
    assert collect_sorted(result_df, *columns) == [
        *(("idle", radius, 1, 1, 0, 0, None) for radius in (25, 50, 100)),
        ("north", 25, 3, 2, 1, 0, None),
        ("north", 50, 3, 2, 1, 1, 47),
        ("north", 100, 3, 2, 1, 1, 47),
        ("south", 25, 4, 3, 1, 0, None),
        ("south", 50, 4, 3, 1, 0, None),
        ("south", 100, 4, 3, 1, 1, 112),
    ]
    assert collect_sorted(
        warehouse.read("region_scales"), "region_lon", "region_lat", "mrad"
    ) == [
        (-1, -1, 1.2747e-5),
        (10, 0, 1.2747e-5),
        (10, 65, pytest.approx(2.339e-5, rel=1e-3)),
    ]
    assert collect_sorted(
        warehouse.read("bus_position_match"), "run_id", "shape_id"
    ) == [(0, None), (1, "north")]


def test_calibration_scans_reports_three_times_regardless_of_radius_count(
    spark, warehouse_of
):
    orphan_reports = [
        make_report(9, seconds, -77.0395, 38.9001) for seconds in range(5000)
    ]
    stops = [{"stop_lon": 0.0, "stop_lat": 0.0}]
    warehouse = warehouse_of(
        **main_street.TABLES
        | {"bus_position": main_street.REPORTS + orphan_reports, "stops": stops}
    )
    rows_read = count_input_rows(
        spark,
        lambda: calibrate_regions(
            warehouse, DAY_WINDOW, trial_radii=(10, 25, 50, 100)
        ).collect(),
    )
    assert rows_read // len(orphan_reports) == 3


def test_multi_radius_matching_equals_matching_each_radius_separately(warehouse_of):
    # Synthetic case: the eastern edge is closer in metres, but only the northern edge is within the 25 m search radius.
    corner_edges = [
        edge("C", 0, 1, (10.0005, 65.0), (10.0005, 65.001)),
        edge("C", 7, None, (9.999, 65.0003), (10, 65.0003)),
    ]
    extra_reports = [
        make_report(3, 0, 10.0, 65.0),
        make_report(3, 1, None, None),
        make_report(3, 2, 10.0, None),
        make_report(4, 0, 10.0, 65.0),
    ]
    warehouse = warehouse_of(
        **main_street.TABLES
        | {
            "matched_ways": (EDGES + corner_edges) * 2,
            "trips": [
                make_trip(1, "S"),
                make_trip(2, "S"),
                make_trip(3, "C"),
                make_trip(4, "edgeless"),
                make_trip(4, None),
            ]
            * 2,
            "bus_position": main_street.REPORTS + extra_reports * 2,
        }
    )
    reports_df = warehouse.read("bus_position")
    network = load_run_network(warehouse, find_pending_runs(warehouse, DAY_WINDOW))
    radii = [100, 5, 25]
    multi_radius_df = match_runs(warehouse, reports_df, network, radii)
    for trial, radius in enumerate(radii):
        single_radius_df = match_runs(warehouse, reports_df, network, radius)
        assert collect_sorted(
            multi_radius_df.filter(f"trial = {trial}").drop("trial")
        ) == collect_sorted(single_radius_df)
    corner_matches_df = multi_radius_df.filter("run_id = 3 AND dist_meters IS NOT NULL")
    assert set(collect_sorted(corner_matches_df, "trial", "edge_seq_num")) == {
        (0, 0),
        (2, 7),
    }


def test_calibration_without_pending_runs_counts_zero_reports_per_trial_radius(
    warehouse_of,
):
    warehouse = warehouse_of(**main_street.TABLES | {"bus_position": [], "stops": []})
    result_df = calibrate_regions(
        warehouse, DAY_WINDOW, radius_metres=37.5, trial_radii=(25, 25)
    )
    assert (
        collect_sorted(
            result_df, "radius_meters", "n_points", "n_reports", "max_dist_meters"
        )
        == [(25, 5, 0, None)] * 2
    )


def test_distance_thresholds_are_configurable(warehouse_of):
    stops = [{"stop_lon": -77.038, "stop_lat": 38.9002}]
    bent_shape = shape("S", *VERTICES[:2], (-77.036, 38.9001), *VERTICES[3:])
    warehouse = warehouse_of(
        **main_street.TABLES | {"stops": stops, "shapes": bent_shape}
    )
    size_exprs = ("size(the_geom)", "size(the_geom_simple)")
    assert collect_sorted(prepare_shape_lines(warehouse), *size_exprs) == [(5, 2)]
    assert collect_sorted(
        prepare_shape_lines(warehouse, stop_metres=20, tolerance_metres=5), *size_exprs
    ) == [(4, 3)]
    assert collect_sorted(
        match_positions(warehouse, DAY_WINDOW, radius_metres=10), "max(dist_meters)"
    ) == [(12,)]


def test_road_update_resumes_after_interruption_and_is_idempotent(
    warehouse_of, stopped_before
):
    updated_line = [(-77.041, 38.9), *VERTICES[:2], (-77.036, 38.901)]
    records = [
        {"osm_id": 100, "lines": [updated_line]},
        {"osm_id": 200, "lines": [VERTICES[2:]]},
    ]
    warehouse = warehouse_of(
        roads=ROADS,
        matched_ways=[*EDGES[:3] * 2, edge("S", 3, 300, *VERTICES[3:])],
        road_files=[make_extract("1", records)],
        bus_position_match=[
            *[make_match(1, 0, 0, 100)] * 2,
            make_match(1, 9, 1, 100, start_point_num=1),
            make_match(1, 99, 3, 300),
        ],
    )

    def run_update():
        return apply_road_update(warehouse, warehouse.read("road_files"))

    def collect_tables() -> dict[str, list]:
        table_names = (
            "roads",
            "road_points",
            "road_segments",
            "edge_ranges",
            "bus_position_match",
        )
        return {name: collect_sorted(warehouse.read(name)) for name in table_names}

    assert collect_sorted(
        files.apply_road_update(warehouse.spark, str(warehouse.source.folder))
    ) == [
        ("S", 0, 100, 0, 1, 1, 2, "renumbered", 1),
        ("S", 1, 100, 1, 2, 2, None, "unranged", 1),
        ("S", 2, 200, 0, 1, 0, 1, "same", 0),
    ]
    with stopped_before("edge_ranges"):
        run_update()
    run_update()
    matches_table = warehouse.table("bus_position_match")
    assert collect_sorted(matches_table.read(), "start_point_num", "end_point_num") == [
        (1, 2),
        (1, 2),
        (2, None),
        (None, None),
    ]
    expected_tables = collect_tables()
    expected_paths = matches_table.paths()
    run_update()
    assert (collect_tables(), matches_table.paths()) == (
        expected_tables,
        expected_paths,
    )


def test_publishing_headways_updates_only_target_day_and_is_idempotent(warehouse_of):
    rows = [
        make_match(run_id, seconds, 0, 100, speed=40)
        for run_id, seconds in enumerate((-86_400, -86_000, 0, 300))
    ]
    warehouse = warehouse_of(matched_ways=EDGES, bus_position_match=rows)
    for _ in range(2):
        publish_daily_headways(warehouse, BASE_TIME.date())
    stored_rows = collect_sorted(
        warehouse.read("bus_position_match"), "run_id", "speed", "headway"
    )
    assert stored_rows == [(0, 40, None), (1, 40, None), (2, 40, None), (3, 40, 300)]


def test_daily_jobs_and_animation_export_prune_older_partitions(warehouse_of):
    def make_run_reports(run_id: int, *offsets: int) -> list[dict]:
        return [
            make_report(run_id, seconds, -77.0395, 38.9001, scheduled_trip_id=1)
            for seconds in offsets
        ]

    day_windows = [
        TimeWindow.of_day(BASE_TIME.date() + timedelta(days=n)) for n in range(4)
    ]
    reports = (
        make_run_reports(1, 0, 10)
        + make_run_reports(2, 86_400, 86_410)
        + make_run_reports(3, 197_990, 198_010)
    )
    warehouse = warehouse_of(**main_street.TABLES | {"bus_position": reports})
    warehouse.table("bus_position").replace(warehouse.read("bus_position"))
    match_positions(warehouse, day_windows[0])
    publish_daily_headways(warehouse, BASE_TIME.date())
    # Corrupt the first day's files so any job that reads those partitions fails.
    for file in Path(str(warehouse.folder)).glob(
        "bus_position*/*/*=2017-12-13*/*/part-*"
    ):
        file.write_text("not Parquet")

    assert set(
        collect_sorted(match_positions(warehouse, day_windows[1]), "run_id")
    ) == {(2,)}
    publish_daily_headways(warehouse, day_windows[1].start.date())
    assert set(
        collect_sorted(
            match_positions(
                warehouse, TimeWindow(day_windows[2].start, day_windows[3].end)
            ),
            "run_id",
        )
    ) == {(3,)}
    frames_df = export_road_animation(
        warehouse, TimeWindow(day_windows[3].start, at(198_005))
    )
    assert collect_sorted(frames_df, "run_id", "frame_ts") == [
        (3, at(198_000)),
        (3, at(198_005)),
    ]


def test_trajectory_and_animation_exports_filter_by_road_and_time_window(warehouse_of):
    warehouse = warehouse_of(**main_street.TABLES)
    window = TimeWindow(at(20), at(60))
    match_positions(warehouse, DAY_WINDOW)
    assert export_road_trajectories(warehouse, DAY_WINDOW).count() == 4
    assert collect_sorted(
        export_road_trajectories(warehouse, window, 100), "way_id", "run_id", "n_points"
    ) == [(100, 1, 1)]
    assert collect_sorted(
        export_road_animation(warehouse, window, way_id=100), "count(*)"
    ) == [(6,)]
    export_road_animation(warehouse, window, street="East Main")
    features = [
        json.loads(line)
        for (line,) in collect_sorted(
            warehouse.table("road_animation_geojson", TEXT_LINES).read()
        )
    ]
    latest_feature = max(
        features, key=lambda feature: feature["properties"]["frame_ts"]
    )
    assert len(features) == 3 and latest_feature["geometry"] == {
        "type": "Point",
        "coordinates": [-77.0335, 38.9001],
    }
