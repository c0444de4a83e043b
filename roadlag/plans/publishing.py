"""Job that publishes results as plain Parquet catalog tables for other SQL tools."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions import exprs
from roadlag.functions.clock import TimeWindow
from roadlag.operators import delay, hotspots
from roadlag.operators.edges import deduplicate_edges, with_way_ranges
from roadlag.operators.roads import road_points
from roadlag.plans.matching import get_run_dates
from roadlag.plans.network import store_ranges
from roadlag.session import run_concurrently
from roadlag.storage.catalog import register
from roadlag.storage.layout import Layout, partition_by_day
from roadlag.storage.paths import SharedPath
from roadlag.storage.table import Table
from roadlag.storage.warehouse import Warehouse

# Table name -> (column that the day partition is derived from, or None; metric column aggregated in the summary).
RESULT_TABLES = {
    "matched_ways": (None, "length"),
    "road_points": (None, "lat"),
    "bus_position_match": ("datetime", "deviation"),
    "way_deviation_change": ("entered_at", "deviation_change"),
    "edge_deviation_change": ("entered_at", "deviation_change"),
    "way_deviation": ("trip_date", "deviation_change"),
    "peak_hotspots": ("service_date", "avg_deviation_change"),
}


def publish_result_tables(
    warehouse: Warehouse,
    database: str,
    folder: str,
    window: TimeWindow,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write edges, matches and delay results to `folder`, register them in `database`, and return a summary.

    `way_deviation_change` covers `window`. Tables with a date column are partitioned by `day`. If `days` is set, only
    those partitions are recomputed and overwritten. The catalog is updated after all writes finish, so readers never
    see a mix of old and new files.
    """
    root = SharedPath(warehouse.spark, folder)
    results = _build_result_tables(warehouse, window, days)
    tables = {
        name: Table(root / name, partition_by_day(date_col) if date_col else Layout())
        for name, (date_col, _) in RESULT_TABLES.items()
    }
    if root.absolute() == warehouse.folder.absolute():
        raise ValueError("the published tables need a folder of their own")

    def write_table(table: Table, df: DataFrame) -> None:
        if days is None or not table.layout.partition:
            table.replace(df)
        else:
            table.replace(
                df.filter(table.layout.value().isin([str(day) for day in days])),
                only=days,
            )

    run_concurrently(
        warehouse.spark,
        *(partial(write_table, tables[name], df) for name, df in results.items()),
    )
    register(database, root, tables)
    return summarise_results(warehouse.spark, database)


def summarise_results(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, non-null metric count and sum of absolute metric values per published table and day."""
    metric_dfs = (
        spark.table(f"`{database}`.{name}").selectExpr(
            f"'{name}' AS table_name",
            f"{'day' if date_col else 'date(NULL)'} AS service_date",
            f"double({metric_col}) AS value",
        )
        for name, (date_col, metric_col) in RESULT_TABLES.items()
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("table_name", "service_date")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(value) AS n_values",
                "coalesce(sum(abs(value)), 0) AS abs_total",
            )
        )
    )


def _build_result_tables(
    warehouse: Warehouse, window: TimeWindow, days: Sequence[date] | None
) -> dict[str, DataFrame]:
    ranges = store_ranges(warehouse)
    edges = warehouse.read("matched_ways")
    matches_table = warehouse.table("bus_position_match")
    matches = matches_table.read(days)
    # Read complete runs, since an edge traversal can span midnight.
    full_run_matches = (
        matches_table.read(get_run_dates(warehouse, min(days), max(days)))
        if days
        else matches
    )
    return {
        "matched_ways": deduplicate_edges(edges),
        "road_points": road_points(warehouse.read("roads")),
        "bus_position_match": with_way_ranges(matches, ranges),
        "way_deviation_change": delay.way_delay_changes(
            warehouse.read("bus_position_match", window), ranges
        ),
        "edge_deviation_change": delay.edge_delay_changes(full_run_matches),
        "way_deviation": delay.trip_way_delay(
            matches, warehouse.read("trip_run_vehicle"), edges
        ),
        "peak_hotspots": hotspots.peak_hotspots(
            delay.peak_delay_changes(matches, ranges)
        ),
    }
