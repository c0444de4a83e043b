"""Shared helpers for reading tables, building document keys and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from roadlag.session import overridden
from roadlag.storage.paths import materialize

# SQL regex literal matching a word: any run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

KEY_COLUMNS = ["doc_key", "text_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. A single file is repartitioned across all cores, since it often has only one row group."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if len(df.inputFiles()) == 1
        else df
    )


def build_key_exprs(id_col: str = "doc_id", content: str = "text") -> list[str]:
    """Build SQL expressions for `KEY_COLUMNS`, which are never null and sort rows by id with null ids last.

    Rows share a key only if both id and content match, so results can be joined back to their source rows
    even when ids are null or duplicated.
    """
    return [
        f"coalesce(bigint({id_col}), {2**63 - 1}L) AS doc_key",
        f"xxhash64({content}) AS text_key",
    ]


def to_keyed_rows(docs: DataFrame, content: str = "text") -> DataFrame:
    """Return each document's key, with its original columns nested in a `row` struct to avoid name collisions."""
    return docs.selectExpr(*build_key_exprs(content=content), "struct(*) AS row")


def settle(rows: DataFrame, purpose: str, outlives_scope: bool = False) -> DataFrame:
    """Materialize `rows` and clean up the upstream shuffle files."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, purpose, outlives_scope)
