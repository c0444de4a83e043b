"""Queries for locating and modelling bus delays."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.functions.text import format_line
from roadlag.operators import delay, hotspots
from roadlag.plans import learning, publishing, reports
from roadlag.plans.network import get_current_ranges
from roadlag.queries import STUDY_DATE
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse

_WITH_LINE = ["* EXCEPT (the_geom)", f"{format_line('the_geom')} AS line"]


def way_hotspots(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Return the way ranges where buses lose time during the evening peak on `day`, across all routes."""
    return reports.publish_way_hotspots(
        Warehouse.scratch(spark, data_dir), _get_evening_window(day)
    ).selectExpr(*_WITH_LINE)


def daily_delay_report(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Load new edges, match the day's pending runs, and return the evening peak hotspots."""
    warehouse = Warehouse.scratch(spark, data_dir)
    hotspots_df = reports.daily_delay_report(
        warehouse, warehouse.read("match_responses"), day, _get_evening_window(day)
    )
    return hotspots_df.selectExpr(*_WITH_LINE)


def publish_result_tables(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Publish edges, matches and delay results to a temporary database, and summarise each catalog table by day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    database = f"roadlag_trial_{uuid.uuid4().hex}"
    output_dir = str(warehouse.folder / "results")
    try:
        return materialize(
            publishing.publish_result_tables(
                warehouse, database, output_dir, _get_evening_window(day)
            ),
            "summary",
        )
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def edge_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each shape where many runs lose time."""
    return reports.publish_edge_hotspots(Warehouse.scratch(spark, data_dir)).selectExpr(
        *_WITH_LINE
    )


def way_delay_changes(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Return the delay change per run and directed way range during the evening peak on `day`."""
    return _compute_way_changes(
        Warehouse.scratch(spark, data_dir), _get_evening_window(day)
    )


def edge_delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay change per run and edge."""
    return delay.edge_delay_changes(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def trip_way_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay change per scheduled trip, way and day."""
    lines_expr = f"array_join(sort_array(array_distinct(transform(way_geom, line -> {format_line('line')}))), '|')"
    trip_delays = reports.publish_trip_way_delay(Warehouse.scratch(spark, data_dir))
    return trip_delays.selectExpr("* EXCEPT (way_geom)", f"{lines_expr} AS way_geom")


def peak_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspots for every morning and evening peak period."""
    warehouse = Warehouse.scratch(spark, data_dir)
    changes = delay.peak_delay_changes(
        warehouse.read("bus_position_match"), get_current_ranges(warehouse)
    )
    return hotspots.peak_hotspots(changes)


def recurring_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the way ranges that are hotspots in the same peak period on multiple days."""
    return hotspots.find_recurring_hotspots(peak_hotspots(spark, data_dir))


def hotspot_corridors(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Merge connected evening peak hotspots into congested corridors."""
    warehouse = Warehouse.scratch(spark, data_dir)
    hotspots_df = hotspots.way_hotspots(
        _compute_way_changes(warehouse, _get_evening_window(day)),
        warehouse.read("roads"),
    )
    return hotspots.build_hotspot_corridors(hotspots_df)


def street_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 streets by average delay increase."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return hotspots.rank_streets_by_delay(
        _compute_way_changes(warehouse), warehouse.read("matched_ways")
    )


def cumulative_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative delay along each run."""
    return delay.cumulative_delay(
        _compute_way_changes(Warehouse.scratch(spark, data_dir))
    )


def interpolate_edge_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the entry time and delay change for each edge entered between two reports."""
    read = Warehouse.scratch(spark, data_dir).read
    return delay.edge_entries(read("bus_position_match"), read("matched_ways"))


def fit_edge_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of the delay change on an edge."""
    return learning.fit_edge_delay_model(Warehouse.scratch(spark, data_dir))


def forecast_run_deviation(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Train on data before `day`, then predict each run's final delay at every report from `day` onwards."""
    warehouse = Warehouse.scratch(spark, data_dir)
    learning.train_run_forecast(warehouse, before=day)
    return learning.forecast_runs(warehouse, since=day)


def cluster_way_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ways into four clusters by delay profile."""
    return learning.cluster_way_delay_profiles(Warehouse.scratch(spark, data_dir))


def _get_evening_window(day: date) -> TimeWindow:
    return TimeWindow.of_day(day, *reports.EVENING_RUSH)


def _compute_way_changes(
    warehouse: Warehouse, window: TimeWindow | None = None
) -> DataFrame:
    return delay.way_delay_changes(
        warehouse.read("bus_position_match", window), get_current_ranges(warehouse)
    )
