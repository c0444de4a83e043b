"""Joins and window computations that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from roadlag.functions import exprs
from roadlag.storage.paths import materialize


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count: one per core, and at least the shuffle partition count on a cluster, which may scale up."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all cores before compute-intensive work such as parsing.

    Adaptive query execution (AQE) sizes tasks by bytes and would otherwise coalesce small input into a few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys` across all cores. The DataFrames may share lineage."""
    aliased_right = right.selectExpr(*(f"{name} AS {name}" for name in right.columns))
    return (
        spread(left, *keys)
        .groupBy(*keys)
        .cogroup(spread(aliased_right, *keys).groupBy(*keys))
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` so that AQE can split a hot key's rows across many tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    reuses the join's partitioning. A side that was just grouped by `keys` breaks the first condition
    and a later aggregation the second. Adding a hash as an extra join key restores both, at negligible
    cost when Spark finds the table small enough to broadcast.
    """
    hash_expr = (
        f"xxhash64(try_cast({keys[0]} AS {dict(table.dtypes)[keys[0]]})) AS _digest"
    )
    joined = rows.selectExpr("*", hash_expr).join(
        table.selectExpr("*", hash_expr), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def with_lookup_column(
    rows: DataFrame,
    lookup_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add column `name` from `lookup_df`, where it must be non-null, matching on `group_cols` and `order_by`.

    A left join would shuffle the rows by all these columns, and a window over the group would shuffle them again.
    The lookup rows are unioned and sorted with the input instead, so one shuffle by `group_cols` serves both.
    """
    peer_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    combined = rows.unionByName(
        lookup_df.selectExpr(*group_cols, *order_by, f"{name} AS _mark"),
        allowMissingColumns=True,
    )
    enriched = spread(combined, *group_cols).selectExpr(
        "*", f"max(_mark) OVER ({peer_window}) AS {name}"
    )
    return enriched.where("_mark IS NULL").drop("_mark")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose keys do not exist in `other`, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a cached `batch` whose keys are not in `existing`.

    The existing keys are semi-joined to the batch first, so a small batch does not shuffle historical data.
    """
    existing_keys = existing.selectExpr(*keys).join(batch, list(keys), "left_semi")
    return batch.join(existing_keys, list(keys), "left_anti")


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    bucket: str,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add the previous `item` in sort order within each `keys` group, or the next one if `following`.

    A plain `lag` sorts a whole group in one task. Here each `bucket`, an expression that must be non-decreasing
    in `item`, is sorted separately, and only its first and last rows are sorted across buckets.
    """
    partition_by = ", ".join(keys)
    order_by = "_item DESC" if following else "_item"
    bucket_window = f"OVER (PARTITION BY {partition_by}, _bucket ORDER BY {order_by})"
    group_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order_by}, {name} IS NOT NULL)"
    )
    lagged = rows.selectExpr(
        "*", f"{item} AS _item", f"{bucket} AS _bucket"
    ).selectExpr(
        "*",
        f"lag(_item) {bucket_window} AS {name}",
        f"lead(_bucket) {bucket_window} IS NULL AS _closes",
    )
    bucket_first_rows = (
        lagged.where(f"{name} IS NULL OR _closes")
        .selectExpr("*", f"lag(_item) {group_window} AS _beyond")
        .where(f"{name} IS NULL")
        .selectExpr(*rows.columns, f"_beyond AS {name}")
    )
    return (
        lagged.where(f"{name} IS NOT NULL")
        .selectExpr(*rows.columns, name)
        .unionByName(bucket_first_rows)
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    value: str,
) -> DataFrame:
    """Add running_total, the cumulative sum of `value` ordered by `order_by`, and total, its sum over the group.

    Each `bucket`, an expression that must be non-decreasing in sort order, is sorted separately. Only the
    per-bucket sums are combined in one task. Keys must not be null, and the ordering must have no ties.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucketed = rows.selectExpr("*", f"{bucket} AS _bucket")
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(expr(f"sum({value}) AS _sum"))
        .selectExpr(
            "*",
            f"sum(_sum) OVER ({partition_clause} ORDER BY _bucket) - _sum AS _before",
        )
        .selectExpr("*", f"sum(_sum) OVER ({partition_clause}) AS total")
    )
    bucket_window = f"PARTITION BY {', '.join([*keys, '_bucket'])} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    return bucketed.join(offsets, [*keys, "_bucket"]).selectExpr(
        *rows.columns,
        f"_before + sum({value}) OVER ({bucket_window}) AS running_total",
        "total",
    )


def with_rank(rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global row number starting at 1, ascending by the `order_by` expressions, which must have no ties."""
    partitioned = rows.repartitionByRange(*exprs(*order_by)).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    ranked = with_running_total(
        materialize(partitioned, "ranges"), [], order_by, bucket="_range", value="1"
    )
    return ranked.selectExpr(*rows.columns, f"running_total AS {name}")


def get_top_n(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first `count` rows ascending by `order_by`, ranked in `place`. Each task emits at most `count`."""
    top_rows = rows.orderBy(*exprs(*order_by)).limit(count)
    return top_rows.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS place"
    )


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = other.selectExpr(
        *(f"{key} AS _listed_{key}" for key in keys)
    ).distinct()
    return rows.join(
        distinct_keys,
        expr(" AND ".join(f"{key} <=> _listed_{key}" for key in keys)),
        how,
    )
