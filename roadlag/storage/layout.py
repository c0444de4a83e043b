"""Physical table layouts: file format, partitioning, and Spark reader and writer options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, xxhash64

NUM_BUCKETS = 16


@dataclass(frozen=True)
class Layout:
    """A file format, its options, and an optional `partition` column holding a SQL `expression` cast to string.

    Files in a partition are sorted by `order`. `files_by` adds shuffle keys so that a partition can be split across
    files. `file_name` sets the output file name for single-task exports.
    """

    format: str = "parquet"
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)
    partition: str | None = None
    expression: str | None = None
    order: Sequence[str] = ()
    files_by: Sequence[str] = ()
    file_name: str | None = None

    def value(self) -> Column:
        """Return the expression for a row's partition value, with nulls mapped to 'none'."""
        return expr(f"coalesce(string({self.expression}), 'none')")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`. Time, spatial and hash partitions have bounded cardinality."""
        return df.agg(collect_set(self.value())).first()[0]

    def packed(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to avoid small output files. Large partitions are split across several tasks."""
        if not self.partition:
            return df.hint("rebalance")
        shuffle_key = xxhash64(self.value(), *map(expr, self.files_by))
        return (
            df.withColumn("_file", shuffle_key).hint("rebalance", "_file").drop("_file")
        )


def partition_by_day(timestamp_expr: str) -> Layout:
    """Parquet in partitions such as `day=2017-12-13`."""
    return Layout(partition="day", expression=f"date({timestamp_expr})")


def partition_by_hour(timestamp_expr: str) -> Layout:
    """Parquet in partitions such as `hour=2017-12-13T17`, for tables that every micro-batch looks into."""
    return Layout(
        partition="hour",
        expression=f"replace(left(string({timestamp_expr}), 13), ' ', 'T')",
    )


def partition_by_hash(key: str) -> Layout:
    """Return a Parquet layout hash-partitioned on `key` into `NUM_BUCKETS` buckets, each sorted by `key`."""
    return Layout(
        partition="bucket",
        expression=f"pmod(xxhash64({key}), {NUM_BUCKETS})",
        order=[key],
    )
