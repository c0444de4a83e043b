"""Map-matching queries for position reports: backlog, matching jobs and match quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions.clock import TimeWindow
from roadlag.operators import activity, audits, snapping, strays
from roadlag.operators.shapes import compute_shape_lengths
from roadlag.plans import matching, upkeep
from roadlag.plans.reports import publish_detour_hotspots
from roadlag.queries import STUDY_DATE
from roadlag.schemas import EDGE_KEY, RANGE_KEY
from roadlag.storage.warehouse import Warehouse

_MATCH_COLUMNS = ["run_id", "datetime", "int(edge_seq_num)", "route_id", "shape_id"]


def shape_activity(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Count trips and reports per shape for the given day."""
    read = Warehouse.scratch(spark, data_dir).read
    return activity.shape_activity(
        read("bus_position", TimeWindow.of_day(day)), read("trips")
    )


def shape_backlog(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Count the runs awaiting matching per shape for the given day."""
    read = Warehouse.scratch(spark, data_dir).read
    reports, matches = (
        read(name, TimeWindow.of_day(day))
        for name in ("bus_position", "bus_position_match")
    )
    return activity.shape_backlog(
        reports, matches, read("trips"), compute_shape_lengths(read("shapes"))
    )


def matched_shape_usage(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Return each matched shape's length and trip usage for the given day."""
    read = Warehouse.scratch(spark, data_dir).read
    return activity.matched_shape_usage(
        read("bus_position", TimeWindow.of_day(day)),
        read("trips"),
        read("matched_ways"),
        compute_shape_lengths(read("shapes")),
    )


def pending_runs(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Return the day's runs that the matching job has not yet processed."""
    read = Warehouse.scratch(spark, data_dir).read
    return activity.pending_runs(
        read("bus_position", TimeWindow.of_day(day)),
        read("bus_position_match"),
        read("trips"),
    )


def snap_positions(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Snap each report from the pending runs to the nearest edge of its shape."""
    read = Warehouse.scratch(spark, data_dir).read
    reports = snapping.get_run_reports(
        read("bus_position", TimeWindow.of_day(day)), pending_runs(spark, data_dir, day)
    )
    snapped = snapping.snap_to_edges(
        reports,
        snapping.index_edges(snapping.partition_edges_by_shape(read("matched_ways"))),
    )
    return snapped.selectExpr(
        "run_id",
        "datetime",
        "route_id",
        "deviation",
        *EDGE_KEY,
        "way_id",
        "dist_meters"
    )


def match_positions(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Match the day's pending runs and return the appended rows."""
    return matching.match_positions(
        Warehouse.scratch(spark, data_dir), TimeWindow.of_day(day)
    ).selectExpr(
        *_MATCH_COLUMNS,
        "deviation",
        *RANGE_KEY,
        "road_class",
        "length",
        "bigint(dist_meters)",
        "interp",
        "trip_dist_pct"
    )


def rematch_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rematch runs with late-arriving reports and return the added rows."""
    return matching.rematch_late_reports(Warehouse.scratch(spark, data_dir)).selectExpr(
        *_MATCH_COLUMNS, "way_id", "deviation", "dist_meters", "interp"
    )


def backfill_way_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each stored match with its edge's current way range and return the matches."""
    return matching.backfill_way_ranges(Warehouse.scratch(spark, data_dir)).selectExpr(
        "run_id",
        "datetime",
        *EDGE_KEY,
        "way_id",
        "deviation",
        "start_point_num",
        "end_point_num"
    )


def match_runs_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads travelled on detours and by runs whose trip has no matched shape."""
    return matching.match_runs_to_roads(Warehouse.scratch(spark, data_dir)).drop(
        "the_geom"
    )


def trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's progress along its shape at every stored match row."""
    read = Warehouse.scratch(spark, data_dir).read
    return snapping.compute_trip_progress(
        read("bus_position_match"), compute_shape_lengths(read("shapes"))
    )


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match quality metrics per route and day."""
    return audits.match_quality(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def off_route_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a run could not be matched to its route (detours and position outages)."""
    return audits.off_route_episodes(
        Warehouse.scratch(spark, data_dir).read("bus_position_match")
    )


def calibrate_regions(
    spark: SparkSession, data_dir: str, day: date = STUDY_DATE
) -> DataFrame:
    """Compute each shape's regional scale and evaluate search radii of 25, 50 and 100 metres on its pending runs."""
    return upkeep.calibrate_regions(
        Warehouse.scratch(spark, data_dir), TimeWindow.of_day(day)
    )


def infer_run_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the matched shape for each run whose trip is unknown, ambiguous or missing a shape."""
    read = Warehouse.scratch(spark, data_dir).read
    return strays.infer_run_shapes(
        read("bus_position"), read("trips"), read("matched_ways")
    )


def detour_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads most used for detours, per route and day."""
    return publish_detour_hotspots(Warehouse.scratch(spark, data_dir))
