"""Read and parse vehicle position feed snapshots. Each snapshot is a JSON body listing the whole fleet."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from roadlag.functions import prevent_filter_pushdown, not_null
from roadlag.functions.clock import floor_time
from roadlag.functions.text import extract_json_array, parse_as
from roadlag.operators.skew import spread
from roadlag.schemas import FEED_SNAPSHOTS, POLL_KEY, REPORT, REPORT_KEY, to_ddl
from roadlag.sources.landing import LandingSource
from roadlag.storage.paths import SharedPath, as_uri

# Maps each report column to its lowercased JSON key in the feed.
FEED_KEYS = {name: name.replace("_", "") for name in REPORT} | {
    "scheduled_trip_id": "tripid",
    "route_short_name": "routeid",
}

_POLL_FILE_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\.json$"

# Approximate number of bytes of entries that a task buffers for deduplication.
_DEDUP_BUFFER_BYTES = 32 * 2**20


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    resume_offset: str | None = None,
    list_once: bool = False,
) -> DataFrame:
    """The raw files `<feed_id>/<yyyyMMddTHHmmss>.json` that land in `folder`, as a stream of feed_id, poll_ts and body.

    Empty and late files come like any other. One that is not named after its poll counts as polled when it was
    written. `LandingSource` explains the options.
    """
    spark.dataSource.register(LandingSource)
    files = spark.readStream.load(
        format=LandingSource.name(),
        folder=as_uri(SharedPath(spark, folder).absolute()),
        files_per_batch=files_per_batch,
        resume=resume_offset or "",
        list_once=list_once,
    )
    file_name_ts = parse_as(
        f"regexp_replace(file_name, r'{_POLL_FILE_PATTERN}', '$1-$2-$3T$4:$5:$6')",
        "timestamp_ntz",
    )
    return files.selectExpr(
        "folder_name AS feed_id",
        f"coalesce({file_name_ts}, CAST(timestamp_micros(written_micros) AS timestamp_ntz)) AS poll_ts",
        "string(content) AS body",
    )


def read_snapshot_stream(
    spark: SparkSession, folder: str, file_format: str, files_per_batch: int
) -> DataFrame:
    """The files of feed_id, poll_ts and body that land in `folder` in one of Spark's formats, as a stream."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.load(folder, file_format, to_ddl(FEED_SNAPSHOTS), **options)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots on feed_id and poll_ts, keeping one row per poll."""
    return snapshots.dropDuplicates(POLL_KEY)


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse batch or streaming snapshots into one row per entry.

    Returns feed_id, poll_ts, entry_num (zero-based), the report columns, is_valid (the report key has
    no nulls), is_usable (the body is JSON with an array of entries) and all the entry's `fields` as strings.
    A snapshot without entries yields one row with a null entry_num, which retains the body if it is unusable.
    Keys are case-insensitive, and values that cannot be cast to their column's type become null.
    """
    return _parse_entries(_explode_entries(snapshots))


def parse_valid_reports(snapshots: DataFrame) -> DataFrame:
    """The valid reports of `parse_snapshots` with feed_id, poll_ts and entry_num, less most of their repeats.

    A feed lists a report until the vehicle sends the next. Where a task finds an entry's very text at an earlier
    poll_ts, feed_id and entry_num, it does not read it again. So the first sighting of every report is always kept.
    """
    entries = (
        _explode_entries(snapshots)
        .filter("entry IS NOT NULL")
        .select(*POLL_KEY, "entry_num", "entry")
    )
    reports = _parse_entries(entries.mapInArrow(_deduplicate_batches, entries.schema))
    return reports.filter("is_valid").select(*REPORT, *POLL_KEY, "entry_num")


def parse_distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots and parse them into typed entries."""
    parsed = parse_snapshots(deduplicate_snapshots(snapshots))
    return parsed.filter("entry_num IS NOT NULL").drop("is_usable", "body", "fields")


def _explode_entries(snapshots: DataFrame) -> DataFrame:
    # Consecutive polls share entries, so co-locating them in a partition lets later steps deduplicate early.
    by_minute = spread(
        snapshots.selectExpr("*", f"{floor_time('poll_ts', 60)} AS minute"),
        "feed_id",
        "minute",
    )
    return (
        by_minute.selectExpr(
            "*", f"{prevent_filter_pushdown(_entries_expr())} AS entries"
        )
        .selectExpr(
            *POLL_KEY,
            "entries",
            "entries IS NOT NULL AS is_usable",
            "if(entries IS NULL, body, NULL) AS body",
        )
        .selectExpr(
            *POLL_KEY,
            "posexplode_outer(entries) AS (entry_num, entry)",
            "is_usable",
            "body",
        )
    )


def _parse_entries(entries: DataFrame) -> DataFrame:
    """Parse each `entry` JSON string into the report columns and `fields`, independently to isolate parse errors."""
    fields_expr = (
        "from_json(entry, 'map<string,string>', map('allowSingleQuotes', 'false'))"
    )
    lookup_exprs = (
        f"get(vals, int(array_position(keys, '{key}')) - 1) AS {name}"
        for name, key in FEED_KEYS.items()
    )
    cast_exprs = (
        f"{parse_as(name, data_type)} AS {name}" for name, data_type in REPORT.items()
    )
    passthrough_columns = [
        *entries.drop(*POLL_KEY, "entry_num", "entry").columns,
        "fields",
    ]
    # Higher-order functions get a separate projection so the surrounding generators stay in whole-stage codegen.
    return (
        entries.selectExpr("*", f"{prevent_filter_pushdown(fields_expr)} AS fields")
        .selectExpr(
            "*",
            "transform(map_keys(fields), key -> lower(key)) AS lowered",
            "map_values(fields) AS vals",
        )
        .selectExpr("*", f"{prevent_filter_pushdown('lowered')} AS keys")
        .selectExpr(*POLL_KEY, "entry_num", *passthrough_columns, *lookup_exprs)
        .selectExpr(
            *POLL_KEY,
            "entry_num",
            f"inline(array(struct({', '.join(cast_exprs)})))",
            *passthrough_columns,
        )
        .selectExpr("*", f"{not_null(*REPORT_KEY)} AS is_valid")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sort_keys = [(name, "ascending") for name in ("poll_ts", "feed_id", "entry_num")]
    batches = iter(batches)
    for batch in batches:
        buffer, buffer_bytes = [batch], batch.nbytes
        while (
            buffer_bytes < _DEDUP_BUFFER_BYTES
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
            buffer_bytes += next_batch.nbytes
        entries = pa.Table.from_batches(buffer)
        sort_indices = pc.sort_indices(
            entries, sort_keys, null_placement="at_start"
        ).to_numpy()
        codes = np.concatenate(
            [
                chunk.indices.to_numpy()
                for chunk in entries["entry"].dictionary_encode().chunks
            ]
        )
        yield from entries.take(
            sort_indices[np.unique(codes[sort_indices], return_index=True)[1]]
        ).to_batches()


def _entries_expr() -> str:
    """Build a SQL expression that extracts a body's entries as JSON strings, or null if the body is unusable.

    Spark returns the same text for a JSON object and for a string containing a serialized object. After masking the
    body's escaped quotes, only the real object still contains a quote. Escaped quotes are rare, so this second parse
    runs only on bodies that contain one.
    """
    has_escaped_quote = r"""contains(body, '\\"') OR contains(body, '\\u0022')"""
    masked_body = r"""regexp_replace(body, r'\\(\\|"|u0022)', '_')"""
    body_variants = f"if({has_escaped_quote}, array(body, {masked_body}), array(body))"
    entry_arrays = f"transform({body_variants}, text -> {extract_json_array('text', 'BusPositions')})"
    object_or_null = (
        """(entry, bare) -> if(contains(bare, '"') OR bare = '{}', entry, NULL)"""
    )
    objects = rf"if(contains(body, '\\'), zip_with(lists[0], element_at(lists, -1), {object_or_null}), lists[0])"
    return f"transform(array({entry_arrays}), lists -> {objects})[0]"
