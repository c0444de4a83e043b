"""Shape inference and detour hotspots for runs that do not match the timetable."""

from pyspark.sql import DataFrame

from roadlag.functions import exprs
from roadlag.functions.geometry import has_fix
from roadlag.operators.activity import trip_assignments
from roadlag.operators.roads import deduplicate_roads
from roadlag.operators.skew import lookup
from roadlag.operators.snapping import (
    partition_edges_by_shape,
    index_edges,
    snap_to_all_shapes,
)


def infer_run_shapes(
    reports: DataFrame, trips: DataFrame, edges: DataFrame
) -> DataFrame:
    """Infer the best-fitting map-matched shape, if any, for each run whose trip does not have exactly one shape.

    A shape fits if most of the run's fixes snap to it and they move forward along it more often than backward.
    Candidates are ranked by most snapped fixes, then smallest total distance, then lowest shape_id.
    """
    shape_counts = trips.groupBy("scheduled_trip_id").agg(
        *exprs("count(DISTINCT shape_id) AS n_listed")
    )
    runs = (
        reports.groupBy("run_id")
        .agg(
            *exprs(
                "min(scheduled_trip_id) AS scheduled_trip_id",
                f"count_if({has_fix()}) AS n_reports",
            )
        )
        .transform(lookup, shape_counts, ["scheduled_trip_id"], "left")
        .selectExpr(
            "run_id",
            "scheduled_trip_id",
            "coalesce(n_listed, 0) AS n_listed",
            "n_reports",
        )
        .filter("n_listed != 1")
    )
    fixes = (
        reports.filter(has_fix())
        .join(runs, "run_id")
        .select("run_id", "n_reports", "datetime", "lon", "lat")
    )
    direction_expr = "sign(edge_seq_num - lag(edge_seq_num) OVER (PARTITION BY run_id, shape_id ORDER BY datetime))"
    best_fits = (
        snap_to_all_shapes(
            fixes, index_edges(partition_edges_by_shape(edges), carry=())
        )
        .selectExpr("*", f"{direction_expr} AS step")
        .groupBy("run_id", "shape_id", "n_reports")
        .agg(
            *exprs(
                "count(*) AS n_snapped",
                "sum(dist_meters) AS metres",
                "sum(step) AS progress",
            )
        )
        .filter("2 * n_snapped > n_reports AND progress > 0")
        .groupBy("run_id")
        .agg(
            *exprs(
                "count(*) AS n_fits",
                "min(struct(-n_snapped AS rank, metres, shape_id, n_snapped)) AS best",
            )
        )
    )
    return runs.join(best_fits, "run_id", "left").selectExpr(
        *runs.columns,
        "coalesce(n_fits, 0) AS n_fits",
        "best.shape_id",
        "best.n_snapped",
        "best.metres / best.n_snapped AS avg_dist_meters",
    )


def rank_detour_hotspots(
    paths: DataFrame,
    reports: DataFrame,
    trips: DataFrame,
    edges: DataFrame,
    roads: DataFrame,
) -> DataFrame:
    """Rank the ways used by detours in `paths` per route and day, excluding ways on the run's assigned shape."""
    runs = reports.groupBy("run_id").agg(
        *exprs("min(scheduled_trip_id) AS scheduled_trip_id")
    )
    rank_window = "PARTITION BY route_id, service_date ORDER BY n_runs DESC, n_detours DESC, way_id"
    return (
        paths.filter("reason = 'detour'")
        .join(lookup(runs, trip_assignments(trips), ["scheduled_trip_id"]), "run_id")
        .transform(
            lookup,
            edges.select("shape_id", "way_id").distinct(),
            ["shape_id", "way_id"],
            "left_anti",
        )
        .groupBy(
            "route_id", *exprs("date(started_at) AS service_date"), "way_id", "run_id"
        )
        .agg(*exprs("size(collect_set(started_at)) AS n_detours", "sum(length) AS km"))
        .groupBy("route_id", "service_date", "way_id")
        .agg(
            *exprs(
                "count(*) AS n_runs",
                "sum(n_detours) AS n_detours",
                "sum(km) AS detour_km",
            )
        )
        .transform(
            lookup,
            deduplicate_roads(roads.select("way_id", "name")),
            ["way_id"],
            "left",
        )
        .selectExpr(
            *"route_id service_date way_id name n_runs n_detours detour_km".split(),
            f"row_number() OVER ({rank_window}) AS place",
        )
    )
