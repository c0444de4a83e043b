"""Read road extracts from ESRI PolyLine shapefiles: geometry in .shp, its index in .shx, attributes in .dbf.

A lightweight first pass validates each extract's headers and uses the index to split it into blocks of records,
reading one block at a time. The blocks are repartitioned across the cluster and decoded in parallel. Extracts
in a folder are never loaded whole: each task opens the files and reads its own range of records.
"""

import struct
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from roadlag.functions import exprs
from roadlag.operators.skew import lookup, spread
from roadlag.schemas import MULTI_LINE
from roadlag.sources.files import read_files
from roadlag.storage.paths import as_uri

RECORDS_PER_BLOCK = 5000
RECORDS_PER_TASK = 200_000

_FILE_EXTENSIONS = ("shp", "shx", "dbf")
_ATTRIBUTES = ("osm_id", "name", "type", "z_order")

# Shape types and byte counts from the ESRI Shapefile Technical Description (1998) and dBASE III.
_NULL_SHAPE = 0
_POLYLINE_TYPES = (3, 13, 23)
_FILE_HEADER_BYTES = 100
_INDEX_ENTRY_BYTES = 8
_RECORD_HEADER_BYTES = 8
_POLYLINE_HEADER_BYTES = 44
_DBF_BLOCK_BYTES = 32
_DBF_FIELDS_END = b"\r"
_DBF_DELETED = b"*"

_BLOCK_SCHEMA = (
    "extract_id string, damage string, first_record int, fields array<array<int>>,"
    " attributes binary, starts array<bigint>, shapes binary"
)
_RECORD_SCHEMA = f"extract_id string, record_num int, osm_id string, name string, type string, z_order string, the_geom {MULTI_LINE}"


def read_extract_files(
    spark: SparkSession, folder: str, records: int = RECORDS_PER_TASK
) -> DataFrame:
    """List the `<folder>/<extract_id>.shp`, `.shx` and `.dbf` files, with one row per range of `records` records.

    Each row contains the file paths rather than their contents, and the record range [first, stop).
    """
    files = read_files(spark, f"{folder}/*.{{{','.join(_FILE_EXTENSIONS)}}}")
    path_exprs = (
        f"first(path) FILTER (WHERE file_name LIKE '%.{ext}') AS {ext}"
        for ext in _FILE_EXTENSIONS
    )
    count_expr = f"max(if(file_name LIKE '%.shx', (length - {_FILE_HEADER_BYTES}) div {_INDEX_ENTRY_BYTES}, 0)) AS indexed"
    return (
        files.groupBy(*exprs("left(file_name, length(file_name) - 4) AS extract_id"))
        .agg(*exprs(*path_exprs, count_expr))
        .selectExpr(
            "* EXCEPT (indexed)",
            f"explode(sequence(0L, greatest(indexed - 1, 0), {records})) AS first",
        )
        .selectExpr("*", f"first + {records} AS stop")
        .transform(spread)
    )


def split_into_blocks(extracts: DataFrame, size: int = RECORDS_PER_BLOCK) -> DataFrame:
    """Split extracts into blocks of `size` records. A corrupt extract ends with an error row that sets `damage`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "extract_id": pa.string(),
                "damage": pa.string(),
                "first_record": pa.int32(),
                "fields": pa.list_(pa.list_(pa.int32())),
                "attributes": pa.binary(),
                "starts": pa.list_(pa.int64()),
                "shapes": pa.binary(),
            }
        )
        for batch in batches:
            for extract_id, shp, shx, dbf, *bounds in zip(*batch.columns):
                record_slice = slice(*(bound.as_py() for bound in bounds), None)
                for block in _read_blocks_or_error([shp, shx, dbf], record_slice, size):
                    yield pa.RecordBatch.from_pylist(
                        [{"extract_id": extract_id.as_py(), **block}], schema
                    )

    bounds = [name for name in ("first", "stop") if name in extracts.columns]
    return spread(
        extracts.select("extract_id", *_FILE_EXTENSIONS, *bounds).mapInArrow(
            split_batches, _BLOCK_SCHEMA
        )
    )


def damaged_extracts(blocks: DataFrame) -> DataFrame:
    """Return the extract_id and reason for each extract that cannot be loaded."""
    return (
        blocks.filter("damage IS NOT NULL")
        .groupBy("extract_id")
        .agg(*exprs("min(damage) AS reason"))
    )


def parse_road_records(blocks: DataFrame) -> DataFrame:
    """Parse the non-deleted records of valid extracts into extract_id, record_num (1-based) and the road columns."""
    return (
        lookup(blocks, damaged_extracts(blocks), ["extract_id"], "left_anti")
        .mapInArrow(_decode_blocks, _RECORD_SCHEMA)
        .selectExpr(
            "extract_id",
            "record_num",
            "try_cast(try_cast(osm_id AS decimal(38,0)) AS bigint) AS way_id",
            "name",
            "type",
            "try_cast(try_cast(z_order AS decimal(38,0)) AS int) AS z_order",
            "if(size(the_geom) > 0, the_geom, NULL) AS the_geom",
        )
    )


def _read_blocks_or_error(
    sources: list[pa.Scalar], record_slice: slice, size: int
) -> Iterator[dict]:
    with ExitStack() as stack:
        files = [stack.enter_context(_open(source)) for source in sources]
        try:
            yield from _blocks(*files, record_slice, size)
        except _CorruptExtractError as error:
            yield {"damage": str(error)}


def _open(source: pa.Scalar) -> pa.NativeFile:
    """Open a path or in-memory file contents for random access. A missing (null) file is treated as empty."""
    if not source.is_valid:
        return pa.BufferReader(b"")
    if source.type in (pa.string(), pa.large_string()):
        fs, path = FileSystem.from_uri(as_uri(source.as_py()))
        return fs.open_input_file(path)
    return pa.BufferReader(source.as_buffer())


def _blocks(
    shp: pa.NativeFile,
    shx: pa.NativeFile,
    dbf: pa.NativeFile,
    record_slice: slice,
    size: int,
) -> Iterator[dict]:
    shp_size = _read_declared_size(shp, ".shp")
    index_count = (
        _read_declared_size(shx, ".shx") - _FILE_HEADER_BYTES
    ) // _INDEX_ENTRY_BYTES
    _require(dbf.size() >= _DBF_BLOCK_BYTES, ".dbf is cut off")
    count, header_size, record_size = struct.unpack("<IHH", dbf.read_at(8, 4))
    _require(dbf.size() >= header_size + count * record_size, ".dbf is cut off")
    _require(count == index_count and record_size > 0, "record counts differ")
    if not record_slice.start:
        ends = (
            _read_record_spans(shx, range(count)[first : first + size])[1].max()
            for first in range(0, count, size)
        )
        _require(
            max(ends, default=_FILE_HEADER_BYTES) == shp_size, "record counts differ"
        )
    field_spans = _parse_field_spans(dbf.read_at(header_size, 0))
    records = range(count)[record_slice]
    for block in (records[i : i + size] for i in range(0, len(records), size)):
        starts, ends = _read_record_spans(shx, block)
        start_offset = starts.min()
        end_offset = ends.max()
        _require(end_offset <= shp_size, "record counts differ")
        shapes = shp.read_at(end_offset - start_offset, start_offset)
        _validate_records(shapes, starts - start_offset, ends - starts)
        yield {
            "first_record": block.start + 1,
            "fields": field_spans,
            "attributes": dbf.read_at(
                len(block) * record_size, header_size + block.start * record_size
            ),
            "starts": starts - start_offset,
            "shapes": shapes,
        }


def _read_declared_size(file: pa.NativeFile, extension: str) -> int:
    declared_size = 2 * int.from_bytes(
        file.read_at(_FILE_HEADER_BYTES, 0)[24:28], "big"
    )
    _require(
        file.size() >= declared_size >= _FILE_HEADER_BYTES, f"{extension} is cut off"
    )
    return declared_size


def _read_record_spans(
    shx: pa.NativeFile, records: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each record's content in the .shp file."""
    entries = shx.read_at(
        _INDEX_ENTRY_BYTES * len(records),
        _FILE_HEADER_BYTES + _INDEX_ENTRY_BYTES * records.start,
    )
    offsets, lengths = (
        2 * np.frombuffer(entries, ">u4").astype(np.int64).reshape(-1, 2).T
    )
    return offsets + _RECORD_HEADER_BYTES, offsets + _RECORD_HEADER_BYTES + lengths


def _validate_records(shapes: bytes, starts: np.ndarray, lengths: np.ndarray) -> None:
    def read_uint32(offsets: np.ndarray) -> np.ndarray:
        return np.frombuffer(shapes, np.uint8).take(
            offsets[:, None] + np.arange(4), mode="clip"
        ) @ 256 ** np.arange(4)

    _require((lengths >= 4).all(), "a record is cut off")
    shape_types = read_uint32(starts)
    _require(
        np.isin(shape_types, (_NULL_SHAPE, *_POLYLINE_TYPES)).all(),
        "not a PolyLine shapefile",
    )
    min_lengths = (
        _POLYLINE_HEADER_BYTES
        + 4 * read_uint32(starts + 36)
        + 16 * read_uint32(starts + 40)
    )
    _require(
        ((shape_types == _NULL_SHAPE) | (min_lengths <= lengths)).all(),
        "a record is cut off",
    )


def _parse_field_spans(header: bytes) -> list[tuple[int, int]]:
    """Return the byte range of each `_ATTRIBUTES` field within a .dbf record, or (0, 0) for a missing field."""
    spans, offset = {}, len(_DBF_DELETED)
    for descriptor_offset in range(
        _DBF_BLOCK_BYTES, len(header) - _DBF_BLOCK_BYTES + 1, _DBF_BLOCK_BYTES
    ):
        if header.startswith(_DBF_FIELDS_END, descriptor_offset):
            break
        name, width = struct.unpack_from("11s5xB", header, descriptor_offset)
        spans[name.split(b"\0")[0].strip().lower().decode(errors="replace")] = (
            offset,
            offset + width,
        )
        offset += width
    return [spans.get(name, (0, 0)) for name in _ATTRIBUTES]


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            dbf_data, starts = block["attributes"], block["starts"]
            record_size = len(dbf_data) // len(starts)
            active = [
                i
                for i in range(len(starts))
                if not dbf_data.startswith(_DBF_DELETED, i * record_size)
            ]
            columns = {
                "extract_id": pa.repeat(block["extract_id"], len(active)),
                "record_num": pa.array(
                    [block["first_record"] + i for i in active], pa.int32()
                ),
            }
            for name, (start, end) in zip(_ATTRIBUTES, block["fields"]):
                values = (
                    dbf_data[i * record_size + start : i * record_size + end].rstrip(
                        b" \0"
                    )
                    for i in active
                )
                columns[name] = pa.array(
                    [value.decode(errors="replace") or None for value in values],
                    pa.string(),
                )
            yield pa.record_batch(
                {
                    **columns,
                    "the_geom": _decode_geometries(
                        block["shapes"], [starts[i] for i in active]
                    ),
                }
            )


def _decode_geometries(shapes: bytes, starts: list[int]) -> pa.Array:
    """Decode each record's linestrings. Coordinates are copied as bytes, without conversion to Python floats."""
    coordinates = []
    line_offsets = [0]
    record_offsets = [0]
    for start in starts:
        if struct.unpack_from("<I", shapes, start)[0] != _NULL_SHAPE:
            n_parts, n_points = struct.unpack_from("<II", shapes, start + 36)
            bounds = [
                *struct.unpack_from(
                    f"<{n_parts}I", shapes, start + _POLYLINE_HEADER_BYTES
                ),
                n_points,
            ]
            points_offset = start + _POLYLINE_HEADER_BYTES + 4 * n_parts
            for part_start, part_end in zip(bounds, bounds[1:]):
                if part_start < part_end <= n_points:
                    coordinates.append(
                        shapes[
                            points_offset
                            + 16 * part_start : points_offset
                            + 16 * part_end
                        ]
                    )
                    line_offsets.append(line_offsets[-1] + part_end - part_start)
        record_offsets.append(len(line_offsets) - 1)
    lon, lat = np.frombuffer(b"".join(coordinates), "<f8").reshape(-1, 2).T
    vertices = pa.StructArray.from_arrays(
        [pa.array(lon), pa.array(lat)], ["lon", "lat"]
    )
    return pa.ListArray.from_arrays(
        record_offsets, pa.ListArray.from_arrays(line_offsets, vertices)
    )


class _CorruptExtractError(ValueError):
    """Raised when an extract fails validation."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise _CorruptExtractError(message)
