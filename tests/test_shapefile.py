"""Tests for road extracts: shapefile round trips, corrupt files, and upserts into the roads table."""

import io
import struct

from roadlag.functions.text import format_lines
from roadlag.plans.loading import load_road_extracts, merge_road_extracts
from roadlag.queries import files, sql
from roadlag.schemas import ROADS
from roadlag.sources import shapefile
from tests.brute_force import text_of
from tests.builders import edge, make_extract, make_dataframe, make_road
from tests.compare import assert_same_rows, collect_sorted

STREET = [(-77.04, 38.9), (-77.038, 38.900001)]


def _read_sequentially(shp: bytes, shx: bytes, dbf: bytes) -> list[tuple]:
    """Parse an extract's records sequentially, without using the .shx index offsets."""
    count, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if (
        any(len(part) < 2 * int.from_bytes(part[24:28]) for part in (shp, shx))
        or len(dbf) < header_size + count * record_size
    ):
        return []
    fields = [
        (dbf[n : n + 11].rstrip(b"\0").decode(), dbf[n + 16])
        for n in range(32, header_size - 1, 32)
    ]
    shp_stream = io.BytesIO(shp[100:])
    dbf_stream = io.BytesIO(dbf[header_size:])
    records = []
    for record_num in range(1, count + 1):
        content = shp_stream.read(2 * int.from_bytes(shp_stream.read(8)[4:]))
        lines = []
        if content[0]:
            n_parts, n_points = struct.unpack_from("<2i", content, 36)
            offsets = [*struct.unpack_from(f"<{n_parts}i", content, 44), n_points]
            points = list(struct.iter_unpack("<2d", content[44 + 4 * n_parts :]))
            lines = [points[start:end] for start, end in zip(offsets, offsets[1:])]
        deletion_flag, row = dbf_stream.read(1), {
            name: dbf_stream.read(size).decode().rstrip(" ") or None
            for name, size in fields
        }
        way_id, z_order = (
            row[name] and int(row[name]) for name in ("osm_id", "z_order")
        )
        if deletion_flag != b"*":
            records.append(
                (
                    record_num,
                    way_id,
                    row["name"],
                    row["type"],
                    z_order,
                    len(lines),
                    text_of(lines),
                )
            )
    return records


def test_extract_load_and_merge_match_sequential_reader(spark, data, duck):
    records = [
        (name, *row)
        for name, *parts in duck.sql("FROM road_files").fetchall()
        for row in _read_sequentially(*parts)
    ]
    assert records
    assert_same_rows(files.load_road_extracts(spark, data), records)

    stored = duck.sql(
        f"SELECT way_id, 'kept', name, type, z_order, geometry, 0 FROM ({sql.load_sql('parts/roads')})"
    )
    shape_counts = dict(
        duck.sql(
            "SELECT way_id, count(DISTINCT shape_id) FROM matched_ways GROUP BY ALL"
        ).fetchall()
    )
    existing = {row[0]: row for row in stored.fetchall()}
    upserts = {
        way: (
            way,
            "updated" if way in existing else "inserted",
            name,
            road_type,
            z_order,
            geometry,
            shape_counts.get(way, 0),
        )
        for _, _, way, name, road_type, z_order, _, geometry in sorted(records)
        if way and geometry
    }
    assert_same_rows(
        files.merge_road_extracts(spark, data), (existing | upserts).values()
    )


def test_records_round_trip_across_blocks(spark):
    records = [
        {"osm_id": 1, "name": " Ölweg", "z_order": -3, "lines": [STREET, [(1.0, 2.0)]]},
        {"osm_id": 2, "lines": [STREET], "deleted": True},
        {"osm_id": 2, "deleted": True},
        {"osm_id": 2, "deleted": True},
        {"osm_id": 1},
        {"name": "Lane", "lines": [STREET]},
    ]
    fields = (
        ("z_order", "N", 2),
        ("oneway", "N", 1),
        ("name", "C", 7),
        ("osm_id", "C", 19),
    )
    blocks = shapefile.split_into_blocks(
        make_dataframe(
            spark,
            "road_files",
            [make_extract("a", records, fields), make_extract("b", [])],
        ),
        size=2,
    )
    assert blocks.count() == 3
    assert collect_sorted(
        shapefile.parse_road_records(blocks),
        "* EXCEPT (the_geom)",
        format_lines("the_geom"),
    ) == [
        ("a", 1, 1, " Ölweg", None, -3, text_of(records[0]["lines"])),
        ("a", 5, 1, None, None, None, None),
        ("a", 6, None, "Lane", None, None, text_of([STREET])),
    ]


def test_corrupt_extracts_in_directory_are_reported_and_not_loaded(
    spark, warehouse_of, tmp_path
):
    # The corruption is simulated for this test.
    one_record, two_records = (
        make_extract("", [{"osm_id": 7, "lines": [STREET]}] * count) for count in (1, 2)
    )
    extracts = {
        "sound": two_records,
        "short shp": {**two_records, "shp": two_records["shp"][:-1]},
        "no shx": {**two_records, "shx": None},
        "short dbf": {**two_records, "dbf": two_records["dbf"][:-2]},
        "fewer rows": {**two_records, "dbf": one_record["dbf"]},
        "more shapes": {**one_record, "shp": two_records["shp"]},
    }
    for name, parts in extracts.items():
        for suffix in ("shp", "shx", "dbf"):
            if parts[suffix]:
                (tmp_path / f"{name}.{suffix}").write_bytes(parts[suffix])
    warehouse = warehouse_of()
    for _ in range(2):
        load_road_extracts(
            warehouse, shapefile.read_extract_files(spark, str(tmp_path))
        )
    assert dict(warehouse.read("extracted_roads").dtypes) == ROADS
    assert collect_sorted(warehouse.read("extracted_roads"), "way_id") == [(7,), (7,)]
    assert dict(collect_sorted(warehouse.read("damaged_extracts"))) == {
        "short shp": ".shp is cut off",
        "no shx": ".shx is cut off",
        "short dbf": ".dbf is cut off",
        "fewer rows": "record counts differ",
        "more shapes": "record counts differ",
    }


def test_reads_by_record_range_and_rejects_extract_if_any_range_is_corrupt(
    spark, tmp_path
):
    valid = make_extract("", [{"osm_id": n, "lines": [STREET]} for n in range(25)])
    # Simulate corruption by overwriting the last record's shape type.
    last_record_offset = 2 * int.from_bytes(valid["shx"][-8:-4]) + 8
    corrupt = {
        **valid,
        "shp": valid["shp"][:last_record_offset]
        + b"\5"
        + valid["shp"][last_record_offset + 1 :],
    }
    for name, parts in (("a b%", valid), ("damaged", corrupt)):
        for suffix in ("shp", "shx", "dbf"):
            (tmp_path / f"{name}.{suffix}").write_bytes(parts[suffix])
    ranges = shapefile.read_extract_files(spark, str(tmp_path), records=10)
    assert ranges.count() == 6 and "binary" not in dict(ranges.dtypes).values()
    blocks = shapefile.split_into_blocks(ranges, size=4)
    assert collect_sorted(shapefile.damaged_extracts(blocks)) == [
        ("damaged", "not a PolyLine shapefile")
    ]
    assert collect_sorted(
        shapefile.parse_road_records(blocks),
        "extract_id",
        "record_num",
        "way_id",
        format_lines("the_geom"),
    ) == [("a b%", n + 1, n, text_of([STREET])) for n in range(25)]


def test_merge_upserts_latest_record_with_geometry_and_is_atomic(
    spark, warehouse_of, stopped_before
):
    warehouse = warehouse_of(
        roads=[
            make_road(1, STREET, name="Old", type="track"),
            make_road(2, name="Kept"),
            make_road(2, name="Kept"),
        ],
        matched_ways=[
            edge("S", 0, 1, *STREET),
            edge("S", 1, 1, *STREET),
            edge("T", 0, 2, *STREET),
        ],
        road_files=[
            make_extract(
                "10",
                [
                    {"osm_id": 1, "name": "Older", "lines": [STREET]},
                    {"osm_id": 3, "lines": [STREET]},
                ],
            ),
            make_extract(
                "9",
                [
                    {"osm_id": 1, "name": name, "lines": [STREET]}
                    for name in ("First", "New")
                ]
                + [{"osm_id": 1}],
            ),
        ],
    )
    with stopped_before("roads"):
        merge_road_extracts(warehouse, warehouse.read("road_files"))
    assert collect_sorted(warehouse.read("roads"), "name") == [
        ("Kept",),
        ("Kept",),
        ("Old",),
    ]

    merged = merge_road_extracts(warehouse, warehouse.read("road_files"))
    assert collect_sorted(
        merged, "way_id", "action", "name", "type", "n_affected_shapes"
    ) == [
        (1, "updated", "New", None, 1),
        (2, "kept", "Kept", None, 0),
        (3, "inserted", None, None, 0),
    ]
    rows_before_rerun = collect_sorted(warehouse.read("roads"))
    merge_road_extracts(warehouse, warehouse.read("road_files"))
    assert collect_sorted(warehouse.read("roads")) == rows_before_rerun
