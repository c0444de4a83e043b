"""Spark session setup for the CLI, and helpers for running actions on any session."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A micro-batch runs many small stages, so cache their generated code and reduce explain and debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack of previous values saved by active `overridden` blocks, per session and config key, oldest first.
_saved_conf_values: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("roadlag").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_empty_dataframe(
    spark: SparkSession, columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can treat as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's scratch scope and job group, so cancelling the caller also cancels them.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost cache blocks are recomputed from lineage.

    The cache is materialized eagerly, since concurrent stages would otherwise each compute the rows.
    """
    rows.persist()
    try:
        rows.write.save(format="noop", mode="append")
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _conf_lock:
        _saved_conf_values[spark, setting].append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(setting, _saved_conf_values[spark, setting].pop())
