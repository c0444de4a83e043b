"""Service quality queries: vehicle spacing, punctuality, speed and run summaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.operators import headways as spacing
from roadlag.operators import punctuality, runs
from roadlag.plans import exports, loading, reports
from roadlag.queries import STUDY_DATE
from roadlag.schemas import REPORT
from roadlag.storage.warehouse import Warehouse


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headway in seconds between consecutive buses per route and edge."""
    return spacing.compute_headways(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway regularity and bunching frequency per route, shape and hour."""
    return spacing.compute_headway_regularity(headways(spark, data_dir))


def publish_daily_headways(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Update the day's match rows with the headway to the previous bus and return them."""
    return reports.publish_daily_headways(
        Warehouse.scratch(spark, data_dir), day
    ).select(
        *"run_id datetime edge_seq_num route_id shape_id interp entered_at previous_run_id headway".split()
    )


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's arrival time and delay at every stop along its shape."""
    return reports.publish_stop_arrivals(Warehouse.scratch(spark, data_dir))


def journey_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and upper-tail journey times from each stop to every later stop, by peak period."""
    return reports.publish_journey_times(Warehouse.scratch(spark, data_dir))


def expand_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each schedule's planned departures, service hours and vehicles per route and day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loading.load_schedule_bundles(warehouse, warehouse.read("gtfs_files"))
    return reports.expand_timetable(warehouse)


def vehicle_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each bus to the bus ahead for every minute."""
    read = Warehouse.scratch(spark, data_dir).read
    return spacing.compute_vehicle_spacing(
        read("bus_position_match"), read("matched_ways")
    )


def route_peak_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality per route, day and peak period."""
    return punctuality.compute_route_peak_punctuality(
        Warehouse.scratch(spark, data_dir).read("bus_position")
    )


def stop_area_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus delays in the area around each stop."""
    read = Warehouse.scratch(spark, data_dir).read
    return punctuality.stop_area_delay(read("bus_position"), read("stops"))


def way_travel_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and nominal speed on each road."""
    return punctuality.compute_way_travel_speeds(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def approx_way_deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-tail schedule deviation per road using approximate quantiles."""
    return punctuality.approx_way_deviation_quantiles(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def approx_route_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of trips and vehicles per route and day, with totals."""
    return punctuality.approx_route_activity(
        Warehouse.scratch(spark, data_dir).read("bus_position")
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's time span, reporting gaps, distance and accumulated delay."""
    return runs.summarise_runs(Warehouse.scratch(spark, data_dir).read("bus_position"))


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored report for each scheduled trip."""
    return runs.latest_positions(
        Warehouse.scratch(spark, data_dir)
        .read("bus_position")
        .selectExpr("run_id", *REPORT)
    )


def export_position_slice(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Export the day's reports as a table and as CSV, and read the CSV back."""
    return exports.export_position_slice(
        Warehouse.scratch(spark, data_dir), TimeWindow.of_day(day)
    )
