"""Summarise trip activity per shape and find the runs that have not been matched yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadlag.functions import exprs, not_null
from roadlag.operators.skew import lookup


def shape_routes(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null (shape_id, route_id) pairs."""
    return (
        trips.filter(not_null("shape_id", "route_id"))
        .select("shape_id", "route_id")
        .distinct()
    )


def trip_assignments(trips: DataFrame) -> DataFrame:
    """Return one shape and route per scheduled trip, taking the lexicographically smallest pair if there are several."""
    return (
        trips.filter(not_null("scheduled_trip_id", "shape_id", "route_id"))
        .groupBy("scheduled_trip_id")
        .agg(expr("min(struct(shape_id, route_id)) AS choice"))
        .selectExpr("scheduled_trip_id", "choice.*")
    )


def pending_runs(
    reports: DataFrame,
    matches: DataFrame,
    trips: DataFrame,
    route_id: str | None = None,
) -> DataFrame:
    """Return the runs in `reports` that have no row in `matches`, with their shape, route and n_reports."""
    runs = lookup(
        _find_unmatched_runs(reports, matches),
        trip_assignments(trips),
        ["scheduled_trip_id"],
    )
    if route_id is not None:
        runs = runs.filter(col("route_id") == route_id)
    return runs.selectExpr(
        "run_id", "scheduled_trip_id", "shape_id", "route_id", "n_reports"
    )


def late_reports(reports: DataFrame, matches: DataFrame, trips: DataFrame) -> DataFrame:
    """The reports that arrived after their run was matched: run_id, datetime, shape_id, route_id."""
    return (
        reports.select("run_id", "datetime", "scheduled_trip_id")
        .join(
            matches.select("run_id", "datetime").distinct(),
            ["run_id", "datetime"],
            "left_anti",
        )
        .join(matches.select("run_id").distinct(), "run_id", "left_semi")
        .transform(lookup, trip_assignments(trips), ["scheduled_trip_id"])
        .drop("scheduled_trip_id")
    )


def shape_activity(reports: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the scheduled trips with reports (ntrips) and the reports (ngps) for each shape."""
    reports_per_trip = reports.groupBy("scheduled_trip_id").count()
    return _aggregate_by_shape(
        reports_per_trip, trips, "count(*) AS ntrips", "sum(count) AS ngps"
    )


def shape_backlog(
    reports: DataFrame, matches: DataFrame, trips: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return each shape's length and n_runs, the number of runs in `reports` that have no row in `matches`."""
    runs_per_trip = (
        _find_unmatched_runs(reports, matches).groupBy("scheduled_trip_id").count()
    )
    return (
        _aggregate_by_shape(runs_per_trip, trips, "sum(count) AS n_runs")
        .join(lengths, "shape_id")
        .selectExpr("shape_id", "length_km AS shape_length", "n_runs")
    )


def matched_shape_usage(
    reports: DataFrame, trips: DataFrame, edges: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return the length and ntrips of each shape that has edges."""
    return (
        shape_activity(reports, trips)
        .join(edges.select("shape_id").distinct(), "shape_id")
        .join(lengths, "shape_id")
        .selectExpr("shape_id", "length_km AS shape_length", "ntrips")
    )


def _find_unmatched_runs(reports: DataFrame, matches: DataFrame) -> DataFrame:
    runs = reports.groupBy("run_id").agg(
        *exprs("min(scheduled_trip_id) AS scheduled_trip_id", "count(*) AS n_reports")
    )
    # Avoid an anti join: with few matches, Spark may push it below the aggregation and shuffle reports instead of runs.
    matched_runs = (
        matches.select("run_id").distinct().selectExpr("*", "true AS is_matched")
    )
    return (
        runs.join(matched_runs, "run_id", "left")
        .filter("is_matched IS NULL")
        .drop("is_matched")
    )


def _aggregate_by_shape(
    trip_metrics: DataFrame, trips: DataFrame, *aggregates: str
) -> DataFrame:
    """Aggregate scheduled trip metrics by shape. A trip listed with two shapes counts towards both."""
    trip_shapes = (
        trips.filter("shape_id IS NOT NULL")
        .select("scheduled_trip_id", "shape_id")
        .distinct()
    )
    return (
        lookup(trip_shapes, trip_metrics, ["scheduled_trip_id"])
        .groupBy("shape_id")
        .agg(*exprs(*aggregates))
    )
