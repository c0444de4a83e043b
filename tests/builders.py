"""Builders for small test tables and raw files. All locations, vehicles and names are synthetic."""

import json
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlag.schemas import TABLES, to_ddl

LonLat = tuple[float, float]

BASE_TIME = datetime(2017, 12, 13, 17)
DBF_FIELDS = (
    ("osm_id", "N", 12),
    ("name", "C", 40),
    ("type", "C", 16),
    ("z_order", "N", 4),
)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_line(*points: LonLat) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in points]


def make_dataframe(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Build a DataFrame. `schema` is a base table name or a DDL string; columns missing from a dict row are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), _to_struct_type(schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every base table to `folder` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_road(way_id: int, *lines: list[LonLat], **overrides: object) -> dict:
    return {
        "way_id": way_id,
        "the_geom": [make_line(*points) for points in lines] or None,
        **overrides,
    }


def edge(
    shape_id: str, number: int, way_id: int | None, *points: LonLat, **overrides: object
) -> dict:
    return {
        "shape_id": shape_id,
        "edge_seq_num": number,
        "way_id": way_id,
        "the_geom": make_line(*points),
        **overrides,
    }


def shape(shape_id: str, *points: LonLat) -> list[dict]:
    return [
        {
            "shape_id": shape_id,
            "shape_pt_sequence": n,
            "shape_pt_lon": lon,
            "shape_pt_lat": lat,
        }
        for n, (lon, lat) in enumerate(points)
    ]


def make_trip(
    scheduled_trip_id: int, shape_id: str | None, route_id: str | None = "R"
) -> dict:
    return {
        "scheduled_trip_id": scheduled_trip_id,
        "shape_id": shape_id,
        "route_id": route_id,
    }


def make_report(
    run_id: int,
    seconds: float,
    lon: float | None,
    lat: float | None,
    deviation: float | None = 0,
    **overrides,
) -> dict:
    """Build a position report row. The trip and vehicle IDs are derived from `run_id` unless overridden."""
    run = {
        "run_id": run_id,
        "scheduled_trip_id": run_id,
        "trip_start_time": BASE_TIME,
        "vehicle_id": f"v{run_id}",
    }
    return {
        **run,
        "datetime": at(seconds),
        "lon": lon,
        "lat": lat,
        "deviation": deviation,
        **overrides,
    }


def make_match(
    run_id: int,
    seconds: float,
    number: int | None,
    way_id: int | None,
    deviation: float | None = 0,
    **overrides,
) -> dict:
    """Build an observed (non-interpolated) match row on shape S of route R."""
    edge_fields = {
        "shape_id": None if number is None else "S",
        "edge_seq_num": number,
        "way_id": way_id,
    }
    return (
        {
            "run_id": run_id,
            "datetime": at(seconds),
            "deviation": deviation,
            "route_id": "R",
            "interp": 0,
        }
        | edge_fields
        | overrides
    )


def entry(
    run_id: int,
    seconds: float,
    lon: float | None = -77.0395,
    deviation: float | None = 0,
    **overrides: object,
) -> dict:
    """Build a raw feed entry with the same run key that `make_report` uses for `run_id`."""
    return {
        "TripID": str(run_id),
        "TripStartTime": BASE_TIME.isoformat(),
        "VehicleID": f"v{run_id}",
        "DateTime": at(seconds).isoformat(),
        "Lon": lon,
        "Lat": 38.9001,
        "Deviation": deviation,
        "RouteID": "R",
        **overrides,
    }


def snapshot(seconds: float, *entries: object, feed_id: str = "east") -> dict:
    return {
        "feed_id": feed_id,
        "poll_ts": at(seconds),
        "body": json.dumps({"BusPositions": entries}),
    }


def encode_polyline(*points: LonLat, precision: int = 6) -> str:
    encoded, previous = "", (0, 0)
    for lon, lat in points:
        current = (round(lat * 10**precision), round(lon * 10**precision))
        for delta in (current[0] - previous[0], current[1] - previous[1]):
            zigzag = 2 * delta if delta >= 0 else -2 * delta - 1
            while zigzag >= 32:
                zigzag, bits = divmod(zigzag, 32)
                encoded += chr(bits + 95)
            encoded += chr(zigzag + 63)
        previous = current
    return encoded


def response(
    shape_id: str, body: object, kind: str = "edges", chunk_num: int = 0
) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"shape_id": shape_id, "kind": kind, "chunk_num": chunk_num, "body": text}


def make_edge_response_body(
    points: list[LonLat], *edges: tuple[int | None, int | None, int | None]
) -> dict:
    """Build an 'edges' response body from a line and each edge's way ID and first and last vertex indices."""
    field_names = ("way_id", "begin_shape_index", "end_shape_index")
    return {
        "shape": encode_polyline(*points),
        "edges": [dict(zip(field_names, values)) for values in edges],
    }


def make_extract(
    extract_id: str, records: list[dict], fields: tuple = DBF_FIELDS
) -> dict:
    """Build a PolyLine shapefile. Each record has attributes, `lines` and an optional `deleted` flag."""
    shp_body = shx_body = dbf_body = b""
    for record_num, record in enumerate(records, 1):
        lines, content = record.get("lines"), struct.pack("<i", 0)
        if lines:
            part_offsets = [sum(map(len, lines[:n])) for n in range(len(lines))]
            coords = [coord for points in lines for point in points for coord in point]
            content = struct.pack(
                f"<i32x2i{len(part_offsets)}i{len(coords)}d",
                3,
                len(lines),
                len(coords) // 2,
                *part_offsets,
                *coords,
            )
        shx_body += struct.pack(">2i", (100 + len(shp_body)) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_num, len(content) // 2) + content
        dbf_body += b"*" if record.get("deleted") else b" "
        for name, field_type, width in fields:
            value = str(record.get(name, "")).encode()
            dbf_body += value.rjust(width) if field_type == "N" else value.ljust(width)

    def with_header(content: bytes) -> bytes:
        return (
            struct.pack(">i20xi", 9994, (100 + len(content)) // 2)
            + struct.pack("<2i64x", 1000, 3)
            + content
        )

    descriptors = b"".join(
        struct.pack("11sc4xB15x", name.encode(), field_type.encode(), width)
        for name, field_type, width in fields
    )
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + len(descriptors),
        1 + sum(field[2] for field in fields),
    )
    files = {
        "shp": with_header(shp_body),
        "shx": with_header(shx_body),
        "dbf": header + descriptors + b"\r" + dbf_body + b"\x1a",
    }
    return {"extract_id": extract_id, **files}


def _to_struct_type(schema: str) -> StructType:
    return StructType.fromDDL(to_ddl(TABLES[schema]) if schema in TABLES else schema)


def _to_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    input_schema = pa.schema(
        field.with_type(pa.float64()) if pa.types.is_decimal(field.type) else field
        for field in arrow_schema
    )
    return pa.Table.from_pylist(records, input_schema).cast(arrow_schema)
