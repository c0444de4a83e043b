"""Read folders of raw files into DataFrames."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit

from roadlag.storage.paths import SharedPath


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per file matching a glob pattern. Spark cannot load the content of files over 2 GB."""
    return with_file_metadata(
        spark.read.format("binaryFile").load(pattern)
    ).unionByName(empty_files(spark, pattern))


def empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return rows in the `read_files` schema for zero-byte files, which all Spark readers silently skip."""
    mtime_by_path = from_json(
        lit(json.dumps(SharedPath(spark, pattern).empty_files())), "map<string,bigint>"
    )
    files = spark.range(1, numPartitions=1).select(
        explode(mtime_by_path).alias("path", "millis")
    )
    return with_file_metadata(
        files.selectExpr(
            "path",
            "timestamp_millis(millis) AS modificationTime",
            "0L AS length",
            "X'' AS content",
        )
    )


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Project Spark binaryFile rows to path, folder_name, file_name, written_at, length and content."""
    return files.selectExpr(
        "path",
        *_path_name_exprs("path"),
        "modificationTime AS written_at",
        "length",
        "content",
    )


def read_text_splits(spark: SparkSession, pattern: str, max_lines: int) -> DataFrame:
    """Read matching files in chunks of up to `max_lines` complete lines, as folder_name, file_name, place and text.

    Large files are split across tasks. Sort by `place` to restore the order of a file's chunks.
    """
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return (
        spark.read.text(pattern, lineSep="\n")
        .selectExpr(
            *_path_name_exprs(path_expr),
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS n",
            "value",
        )
        .groupBy(
            "folder_name",
            "file_name",
            expr(f"struct(block, n div {max_lines} AS part) AS place"),
        )
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(n, value))).value, '\n') || '\n' AS text"
            )
        )
    )


def _path_name_exprs(path: str) -> tuple[str, str]:
    return (
        f"element_at(split({path}, '/'), -2) AS folder_name",
        f"element_at(split({path}, '/'), -1) AS file_name",
    )
