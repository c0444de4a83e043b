"""Validate GTFS schedule CSV files and parse them into typed tables, mapping columns by header name.

Spark's CSV source maps columns by position for all files in a scan, but each transit operator orders
and omits columns differently. Each file is therefore split into chunks of complete records that include
its header, and the chunks are repartitioned across the cluster and parsed in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions import prevent_filter_pushdown, exprs
from roadlag.functions.geometry import point
from roadlag.operators.skew import lookup, spread
from roadlag.schemas import SHAPES, STOPS, TRIPS, Columns
from roadlag.sources.files import empty_files, read_text_splits
from roadlag.storage.paths import materialize


def _columns(spec: str) -> Columns:
    """Parse whitespace-separated `name[:type]` tokens into a schema. The type defaults to string."""
    return {
        name: dtype or "string"
        for name, _, dtype in (token.partition(":") for token in spec.split())
    }


# The schema of each file in a bundle. Every file may also have a transit_system column.
_FILE_COLUMNS = {
    "agency": _columns(
        "agency_id agency_name agency_url agency_timezone agency_lang agency_phone agency_fare_url"
    ),
    "calendar": _columns(
        "service_id monday:int tuesday:int wednesday:int thursday:int friday:int saturday:int sunday:int"
        " start_date end_date"
    ),
    "calendar_dates": _columns("service_id date exception_type:int"),
    "fare_attributes": _columns(
        "fare_id price currency_type payment_method:int transfers:int transfer_duration exception_type:int"
        " agency_id:bigint"
    ),
    "fare_rules": _columns("fare_id route_id origin_id destination_id contains_id"),
    "feed_info": _columns(
        "feed_publisher_name feed_publisher_url feed_lang feed_start_date feed_end_date feed_version"
    ),
    "frequencies": _columns("trip_id start_time end_time headway_secs exact_times:int"),
    "routes": _columns(
        "route_id agency_id route_short_name route_long_name route_type route_text_color route_color route_url"
        " route_desc"
    ),
    "shapes": SHAPES,
    "stop_times": _columns(
        "trip_id arrival_time arrival_time_seconds:bigint departure_time departure_time_seconds:bigint stop_id"
        " stop_sequence stop_headsign pickup_type drop_off_type shape_dist_traveled"
    ),
    "stops": STOPS,
    "transfers": _columns(
        "from_stop_id:bigint to_stop_id transfer_type:int min_transfer_time"
    ),
    "trips": TRIPS,
}
SCHEDULE_TABLES: Mapping[str, Columns] = {
    table: {"transit_system": "string", **columns}
    for table, columns in _FILE_COLUMNS.items()
}

# Files that transit operators include in their bundles but that are not part of the schedule.
SKIPPED_FILES = ("too_fast.txt", "route_xref.txt")

FILE_KEY = ["bundle_id", "file_name"]
RECORDS_PER_CHUNK = 1000

_GEOMETRY = {
    "stops": point("stop_lon", "stop_lat"),
    "shapes": point("shape_pt_lon", "shape_pt_lat"),
}
_NUMBER_TYPES = sorted(
    {dtype for columns in SCHEDULE_TABLES.values() for dtype in columns.values()}
    - {"string"}
)

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"?+'
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_PATTERN}|")++'
_BALANCED_QUOTES_PATTERN = (
    r'^(?:[^"]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+\z'
)


def read_bundle_files(
    spark: SparkSession, folder: str, lines: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Read `<folder>/<bundle_id>/<table>.txt` files of any size into rows of bundle_id, file_name and body.

    Each body contains the file's header and roughly `lines` lines of complete records. A file with an
    unclosed quoted field produces a single null body, so validation rejects it.
    """
    pattern = f"{folder}/*/*.txt"
    splits = read_text_splits(spark, pattern, lines).withColumnRenamed(
        "folder_name", "bundle_id"
    )
    aligned, unclosed_files = _align_splits_to_records(splits)
    aligned = aligned.selectExpr(
        "*", f"regexp_substr(text, r'{_RECORD_PATTERN}') AS first_record"
    )
    header_expr = "min(struct(piece, first_record)) FILTER (WHERE first_record IS NOT NULL) AS header"
    bodies = lookup(
        aligned, aligned.groupBy(*FILE_KEY).agg(*exprs(header_expr)), FILE_KEY
    ).selectExpr(
        *FILE_KEY,
        r"if(piece > header.piece, header.first_record || '\n' || text, text) AS body",
        "piece",
        "header",
    )
    empty_bodies = empty_files(spark, pattern).selectExpr(
        "folder_name AS bundle_id", "file_name", "'' AS body"
    )
    bodies = bodies.filter("header IS NULL OR piece >= header.piece").select(
        *empty_bodies.columns
    )
    return bodies.union(empty_bodies).unionByName(
        unclosed_files, allowMissingColumns=True
    )


def split_into_chunks(files: DataFrame, size: int = RECORDS_PER_CHUNK) -> DataFrame:
    """Split each file into one or more rows of up to `size` records, each parsed into an array of fields.

    Byte order marks and blank lines are dropped. Every chunk includes the file's header, the declared
    column types (kinds), and any header validation error (header_fault).
    """
    text_expr = r"if(startswith(body, '\uFEFF'), substring(body, 2), body)"
    records_expr = f"regexp_extract_all({text_expr}, r'{_RECORD_PATTERN}', 0)"
    slices_expr = f"transform(sequence(2, greatest(size(all_records), 2), {size}), n -> slice(all_records, n, {size}))"
    header_error_expr = """CASE
        WHEN declared IS NULL THEN 'unknown file'
        WHEN all_records IS NULL THEN 'unclosed quote'
        WHEN header IS NULL THEN 'no header'
        WHEN exists(kinds, kind -> kind IS NULL) THEN 'unknown column ' || array_except(header, map_keys(declared))[0]
        WHEN size(array_distinct(header)) < size(header) THEN 'repeated column'
    END"""
    chunks = (
        files.selectExpr(
            *FILE_KEY, f"{prevent_filter_pushdown(records_expr)} AS all_records"
        )
        .selectExpr(
            "*",
            f"{_fields('get(all_records, 0)')} AS header",
            f"{_column_types_expr()} AS declared",
        )
        .selectExpr(
            "*", "transform(header, name -> try_element_at(declared, name)) AS kinds"
        )
        .selectExpr("* EXCEPT (declared)", f"{header_error_expr} AS header_fault")
        .selectExpr("* EXCEPT (all_records)", f"explode({slices_expr}) AS texts")
    )
    parse_expr = f"transform(texts, text -> {_fields('text')})"
    return spread(chunks).selectExpr(
        "* EXCEPT (texts)", f"{prevent_filter_pushdown(parse_expr)} AS records"
    )


def validate_files(chunks: DataFrame) -> DataFrame:
    """Return one row per file with its status ('loaded', 'rejected' or 'skipped'), n_rows, n_values and reason.

    A single invalid record causes the whole file to be rejected. Only rejected files have a reason.
    """
    invalid_number_cases = " ".join(
        f"WHEN '{dtype}' THEN exists(records, fields -> fields[n] != '' AND try_cast(fields[n] AS {dtype}) IS NULL)"
        for dtype in _NUMBER_TYPES
    )
    error_expr = f"""CASE
        WHEN header_fault IS NOT NULL THEN header_fault
        WHEN exists(records, fields -> size(fields) != size(header)) THEN 'wrong number of fields'
        ELSE 'bad number in ' || get(filter(header, (name, n) -> CASE kinds[n] {invalid_number_cases} ELSE false END), 0)
    END"""
    value_count = "size(array_remove(flatten(records), ''))"
    return (
        chunks.selectExpr(
            *FILE_KEY,
            f"{error_expr} AS fault",
            "size(records) AS n_records",
            f"{value_count} AS n_filled",
        )
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "min(fault) AS fault",
                "sum(n_records) AS n_records",
                "sum(n_filled) AS n_filled",
            )
        )
        .selectExpr(
            *FILE_KEY,
            f"if(file_name IN {SKIPPED_FILES}, 'skipped', if(fault IS NULL, 'loaded', 'rejected')) AS status",
            "if(status = 'loaded', n_records, 0) AS n_rows",
            "if(status = 'loaded', n_filled, 0) AS n_values",
            "if(status = 'rejected', fault, NULL) AS reason",
        )
    )


def parse_table_rows(chunks: DataFrame, report: DataFrame, table: str) -> DataFrame:
    """Parse one table's rows from the files that `report` marks as loaded, keeping their bundle_id.

    Missing columns and empty fields become null. Stops and shapes also get a point geometry column, the_geom.
    """
    table_filter = f"file_name = '{table}.txt'"
    columns = SCHEDULE_TABLES[table]
    loaded_bundles = report.filter(f"{table_filter} AND status = 'loaded'").select(
        "bundle_id"
    )
    index_exprs = (
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in columns
    )
    casts = (
        f"try_cast(nullif(get(fields, {name}), '') AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    df = (
        lookup(chunks.filter(table_filter), loaded_bundles, ["bundle_id"], "left_semi")
        .selectExpr("bundle_id", "records", *index_exprs)
        .selectExpr("* EXCEPT (records)", "explode(records) AS fields")
        .selectExpr("bundle_id", *casts)
    )
    return (
        df.selectExpr("*", f"{_GEOMETRY[table]} AS the_geom")
        if table in _GEOMETRY
        else df
    )


def load_schedule_table(files: DataFrame, table: str) -> DataFrame:
    """Validate and parse one table's files across all bundles."""
    chunks = split_into_chunks(files.filter(f"file_name = '{table}.txt'"))
    return parse_table_rows(chunks, validate_files(chunks), table)


def _align_splits_to_records(splits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align splits to record boundaries. Return the numbered splits and the keys of files with an unclosed quote.

    Whether a split starts inside a quoted field depends on all preceding splits. Each split therefore computes
    its final quote state for both possible initial states, so the window functions only process a few flags.
    These flags also identify files that end inside a quoted field, whose text is never reassembled.
    """
    quote_prefixed = """'"' || text"""
    splits = splits.selectExpr(
        "*",
        f"int(text NOT RLIKE r'{_BALANCED_QUOTES_PATTERN}') AS flips",
        f"flips = int({quote_prefixed} NOT RLIKE r'{_BALANCED_QUOTES_PATTERN}') AS forgets",
        f"length(regexp_substr({quote_prefixed}, r'{_RECORD_PATTERN}')) - 1 AS tail",
        "tail < length(text) AS ends_record",
    )
    splits = materialize(splits, "passages")
    window = f"PARTITION BY {', '.join(FILE_KEY)} ORDER BY place"
    flips_at_reset = f"max(if(forgets, flipped, 0)) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    quote_states = (
        splits.selectExpr(
            "* EXCEPT (text)", f"sum(flips) OVER ({window}) - flips AS flipped"
        )
        .selectExpr(
            "*", f"(flipped - coalesce({flips_at_reset}, 0)) % 2 = 1 AS in_quotes"
        )
        .selectExpr(
            *FILE_KEY,
            "place",
            "in_quotes",
            f"count_if(ends_record OR NOT in_quotes) OVER ({window}) AS piece",
            f"first(flips != int(in_quotes AND NOT forgets)) OVER ({window} DESC) AS is_unclosed",
        )
    )
    fragments_expr = """if(in_quotes AND ends_record,
        map(piece - 1, left(text, tail), piece, substr(text, tail + 1)),
        map(piece, text))"""
    aligned = (
        splits.join(quote_states.filter("NOT is_unclosed"), [*FILE_KEY, "place"])
        .selectExpr(*FILE_KEY, "place", f"explode({fragments_expr}) AS (piece, text)")
        .groupBy(*FILE_KEY, "piece")
        .agg(
            *exprs(
                "array_join(sort_array(collect_list(struct(place, text))).text, '') AS text"
            )
        )
    )
    return aligned, quote_states.filter("is_unclosed").select(*FILE_KEY).distinct()


def _fields(record: str) -> str:
    raw_fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD_PATTERN})', 1)"
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    unquoted = f"""if({is_quoted}, replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""


def _column_types_expr() -> str:
    """Build a SQL expression mapping column names to types for a row's file_name, or null for an unknown file."""
    cases = " ".join(
        f"WHEN '{table}.txt' THEN map({', '.join(f'{name!r}, {dtype!r}' for name, dtype in columns.items())})"
        for table, columns in SCHEDULE_TABLES.items()
    )
    return f"CASE file_name {cases} END"
