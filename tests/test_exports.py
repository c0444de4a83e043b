"""Tests for exported files, read back from disk without Spark."""

import csv
import json
from pathlib import Path

from roadlag.functions.clock import TimeWindow
from roadlag.plans import exports
from tests import main_street
from tests.builders import at, edge, make_dataframe, make_match, make_report, make_road
from tests.compare import collect_sorted
from tests.main_street import VERTICES


def _list_part_files(warehouse, table: str) -> list[Path]:
    return [
        path
        for directory in warehouse.table(table).paths()
        for path in sorted(Path(directory).glob("part-*"))
    ]


def _read_features(warehouse, table: str) -> list[dict]:
    return [
        json.loads(line)
        for path in _list_part_files(warehouse, table)
        for line in path.read_text().splitlines()
    ]


def test_central_streets_export_is_single_feature_collection_sorted_by_distance(
    warehouse_of,
):
    roads = [
        make_road(1),
        make_road(2, [(-5, 2), (5, 2)], name="Long"),
        make_road(3, [(0, 3), (0, 4)]),
        make_road(4, [(0, 2)]),
        make_road(5, [(0, 0)]),
    ]
    warehouse = warehouse_of(
        roads=roads * 2,
        matched_ways=[edge("S", way_id, way_id, (0, 0)) for way_id in (1, 2, 3, 4)],
    )
    for limit, expected_way_ids in ((0, []), (2, [2, 4]), (9, [2, 4, 3, 1])):
        exports.export_central_streets(warehouse, (0, 0), limit)
        (output_dir,) = warehouse.table("central_streets_geojson").paths()
        layer = json.loads(Path(output_dir, "streets.geojson").read_text())
        assert layer["type"] == "FeatureCollection"
        assert [
            feature["properties"]["way_id"] for feature in layer["features"]
        ] == expected_way_ids
    assert layer["features"][0] == {
        "type": "Feature",
        "geometry": {"type": "MultiLineString", "coordinates": [[[-5, 2], [5, 2]]]},
        "properties": {"way_id": 2, "name": "Long", "type": None, "z_order": None},
    }
    exports.export_bus_streets(warehouse)
    assert sorted(
        map(json.dumps, _read_features(warehouse, "bus_layer_geojson"))
    ) == sorted(map(json.dumps, layer["features"]))


def test_route_layers_contain_planned_matched_and_gps_lines(warehouse_of):
    warehouse = warehouse_of(**main_street.TABLES)
    exports.export_route_layers(warehouse)
    actual = {
        (
            *feature["properties"].values(),
            feature["geometry"]["type"],
            len(feature["geometry"]["coordinates"]),
        )
        for feature in _read_features(warehouse, "route_layers_geojson")
    }
    assert actual == {
        ("R", "planned", "S", "LineString", 5),
        ("R", "matched", "S", "MultiLineString", 4),
        ("R", "gps", "1", "LineString", 5),
        ("R", "gps", "2", "LineString", 4),
    }
    assert exports.export_route_layers(warehouse, route_id="other").count() == 0


def test_punctuality_layer_includes_metrics(warehouse_of):
    matches = [
        make_match(n % 2, n, 0, 100, deviation)
        for n, deviation in enumerate([-2.25, -2, 7, 7.25, None])
    ]
    warehouse = warehouse_of(
        **main_street.TABLES,
        bus_position_match=matches + [make_match(5, 0, 0, 100, 50, interp=1)],
    )
    exports.export_punctuality_layer(warehouse)
    (feature,) = _read_features(warehouse, "segment_punctuality_geojson")
    assert feature["geometry"]["coordinates"] == [
        list(vertex) for vertex in VERTICES[:2]
    ]
    assert list(feature["properties"].values()) == [100, 0, 1, 4, 2, 2.5, 0.5]


def test_position_slice_supports_append_and_replace_modes(warehouse_of):
    warehouse = warehouse_of(**main_street.TABLES)
    for start, end, mode, expected_count in (
        (0, 60, "replace", 3),
        (600, 630, "append", 5),
        (690, 690, "replace", 1),
    ):
        exports.export_position_slice(warehouse, TimeWindow(at(start), at(end)), mode)
        rows = [
            row
            for path in _list_part_files(warehouse, "position_slice_csv")
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        assert len(rows) == warehouse.read("position_slice").count() == expected_count
    assert (rows[0]["vehicle_id"], rows[0]["lon"], rows[0]["trip_headsign"]) == (
        "v2",
        "-77.033",
        "",
    )


def test_large_single_file_slice_is_split_into_part_files_for_parallel_reads(
    spark, warehouse_of, tmp_path
):
    template_df = make_dataframe(spark, "bus_position", [make_report(1, 0, 1, 2)]).drop(
        "run_id", "trip_headsign"
    )
    positions_df = template_df.selectExpr(
        "*",
        "explode(sequence(1L, 120000L)) AS run_id",
        r"'two\nlines' AS trip_headsign",
    )
    positions_df.coalesce(1).write.parquet(
        str(tmp_path / "history/bus_position.parquet")
    )
    warehouse = warehouse_of(str(tmp_path / "history"))
    exported_df = exports.export_position_slice(warehouse, TimeWindow(at(0), at(1)))
    assert collect_sorted(exported_df.distinct().groupBy("trip_headsign").count()) == [
        ("two\nlines", 120_000)
    ]
    file_contents = [
        path.read_text() for path in _list_part_files(warehouse, "position_slice_csv")
    ]
    assert [
        len(list(csv.DictReader(text.splitlines(keepends=True))))
        for text in file_contents
    ] == [100_000, 20_000]
