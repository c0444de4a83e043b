"""Tests for the persisted spatial index: tiling, lookups, incremental updates and partition pruning."""

import random
import re
import shutil
from fractions import Fraction
from pathlib import Path

import pytest

from roadlag.operators import snapping, tiles
from roadlag.plans import indexing
from roadlag.plans.loading import upsert_stored_ways
from roadlag.plans.network import match_shapes_to_roads
from roadlag.storage.warehouse import Warehouse
from tests import main_street
from tests.builders import make_dataframe, make_report, make_road, shape
from tests.compare import assert_same_rows, collect_sorted
from tests.main_street import ROADS, VERTICES

FAR_ROADS = [
    make_road(1000 + n, [(2 + n / 100, 48.0), (2 + n / 100, 48.3)]) for n in range(90)
]


def _intersects_box(segment: tuple, bbox: tuple) -> bool:
    """Return whether the segment intersects the bounding box, by clipping it with exact fractions."""
    t_min, t_max = Fraction(0), Fraction(1)
    for start, end, axis_min, axis_max in (
        (segment[0], segment[2], bbox[0], bbox[2]),
        (segment[1], segment[3], bbox[1], bbox[3]),
    ):
        if start != end:
            t_enter, t_exit = sorted(
                Fraction(bound - start, end - start) for bound in (axis_min, axis_max)
            )
            t_min = max(t_min, t_enter)
            t_max = min(t_max, t_exit)
        elif not axis_min <= start <= axis_max:
            return False
    return t_min <= t_max


def _squared_distance(segment: tuple, x: int, y: int) -> Fraction:
    x1, y1, x2, y2 = segment
    t = min(
        max(
            Fraction(
                (x - x1) * (x2 - x1) + (y - y1) * (y2 - y1),
                (x2 - x1) ** 2 + (y2 - y1) ** 2 or 1,
            ),
            0,
        ),
        1,
    )
    return (x1 + t * (x2 - x1) - x) ** 2 + (y1 + t * (y2 - y1) - y) ** 2


def _corrupt_far_tiles(warehouse) -> None:
    """Overwrite the files of distant sheet partitions with invalid data, so only queries that scan them fail."""
    files = list(
        Path(str(warehouse.folder), "road_index").glob("*/sheet=e[0-9]*/*/part-*")
    )
    assert len(files) > 1
    for file in files:
        file.write_text("not Parquet")


def test_tiling_and_box_and_radius_lookups_are_exact_at_boundaries(
    warehouse_of, tmp_path
):
    rng = random.Random(2)
    segments = [
        tuple(5000 * rng.randint(-5, 5) + rng.choice([0, 0, 0, 1]) for _ in range(4))
        for _ in range(300)
    ]
    segments += [segment[:2] * 2 for segment in segments[:40]]
    roads = [
        make_road(n, [(x1 / 1e6, y1 / 1e6), (x2 / 1e6, y2 / 1e6)])
        for n, (x1, y1, x2, y2) in enumerate(segments)
    ]
    warehouse = warehouse_of(roads=roads * 2)
    assert collect_sorted(
        indexing.get_or_build_index(warehouse, "road"), "way_id", *tiles.TILE
    ) == [
        (n, x, y)
        for n, segment in enumerate(segments)
        for x in range(-4, 4)
        for y in range(-4, 4)
        if _intersects_box(segment, [10_000 * bound for bound in (x, y, x + 1, y + 1)])
    ]

    shutil.copytree(f"{warehouse.folder}/road_index", tmp_path / "alone" / "road_index")
    index_only_warehouse = Warehouse(
        warehouse.spark.newSession(), str(tmp_path / "alone")
    )
    in_box = [
        (n,)
        for n, segment in enumerate(segments)
        if _intersects_box(segment, (-5000, -15_000, 10_000, -5000))
    ]
    assert (
        collect_sorted(
            indexing.look_up_box(
                index_only_warehouse, "road", (-0.005, -0.015, 0.01, -0.005)
            ),
            "way_id",
        )
        == in_box
    )
    in_radius = [
        (n,)
        for n, segment in enumerate(segments)
        if _squared_distance(segment, 5000, 0) <= 5000**2
    ]
    result = tiles.find_items_in_radius(
        indexing.get_or_build_index(warehouse, "road"), 0.005, 0, 0.005
    )
    assert collect_sorted(result, "way_id") == in_radius


def test_lookups_and_map_matching_prune_distant_partitions(spark, warehouse_of, capsys):
    warehouse = warehouse_of(roads=ROADS + FAR_ROADS, shapes=shape("S", *VERTICES))
    index = indexing.get_or_build_index(warehouse, "road")
    _corrupt_far_tiles(warehouse)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        index.collect()

    assert collect_sorted(
        indexing.look_up_radius(warehouse, "road", VERTICES[0], 10),
        "way_id",
        "point_num",
    ) == [(100, 0)]
    matched_edges = collect_sorted(
        match_shapes_to_roads(warehouse),
        "edge_seq_num",
        "way_id",
        "names",
        "end_point_num",
    )
    assert matched_edges == [(0, 100, "West Main", 2), (1, 200, "East Main", 2)]
    tiles.find_items_near_legs(
        index,
        tiles.points_to_legs(make_dataframe(spark, "lon double, lat double", VERTICES)),
        50,
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(sheet", capsys.readouterr().out
    )


def test_updates_write_only_affected_partitions_and_match_full_rebuild(
    spark, warehouse_of
):
    warehouse = warehouse_of(**main_street.TABLES | {"roads": ROADS + FAR_ROADS})
    initial_result = collect_sorted(indexing.build_spatial_index(warehouse))
    road_index = warehouse.table("road_index")
    report_index = warehouse.table("report_index")
    far_road_paths = {path for path in road_index.paths() if "sheet=e-" not in path}
    old_report_paths = set(report_index.paths())
    assert collect_sorted(indexing.build_spatial_index(warehouse)) == initial_result

    road_updates = [
        make_road(100, [(-70.0, 30.0), (-70.02, 30.01)]),
        make_road(200),
        make_road(300, VERTICES),
    ]
    upsert_stored_ways(warehouse, make_dataframe(spark, "roads", road_updates))
    new_reports = make_dataframe(
        spark,
        "bus_position",
        [
            make_report(9, 0, *VERTICES[0]),
            make_report(9, 1, 0, 0),
            make_report(9, 2, None, 1),
        ],
    )
    indexing.update_table_and_index(
        warehouse,
        "report",
        new_reports,
        lambda: warehouse.table("bus_position").append(new_reports),
    )
    for name in ("road", "report"):
        layer = tiles.LAYERS[name]
        assert_same_rows(
            indexing.get_or_build_index(warehouse, name),
            layer.items(warehouse.read(layer.source)),
        )
    assert far_road_paths < set(road_index.paths()) and old_report_paths < set(
        report_index.paths()
    )


def test_snapping_from_index_matches_direct_snapping(warehouse_of, tiny_data):
    warehouse = warehouse_of(tiny_data)
    reports = warehouse.read("bus_position").join(
        warehouse.read("trips"), "scheduled_trip_id"
    )
    reports = reports.select("run_id", "datetime", "shape_id", "lon", "lat")
    direct_index = snapping.index_edges(
        snapping.partition_edges_by_shape(warehouse.read("matched_ways"))
    )
    assert_same_rows(
        indexing.snap_from_index(warehouse, reports),
        snapping.snap_to_edges(reports, direct_index),
    )
