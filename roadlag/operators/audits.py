"""Data quality checks for problems that silently drop, duplicate or mislocate runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs
from roadlag.operators.delay import RUN_WINDOW_SPEC, observed_rows
from roadlag.operators.edges import HAS_WAY_RANGE
from roadlag.operators.shapes import filter_valid_points
from roadlag.operators.skew import lookup
from roadlag.schemas import EDGE_KEY

MIN_EPISODE_REPORTS = 3


def schedule_link_problems(
    reports: DataFrame, trips: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Check referential integrity across reports, trips and shapes, returning problem, entity_id and n_rows."""
    report_counts = reports.groupBy("scheduled_trip_id").agg(
        expr("count(*) AS n_reports")
    )
    schedule_counts = (
        trips.groupBy("scheduled_trip_id", "shape_id")
        .count()
        .groupBy("scheduled_trip_id")
        .agg(*exprs("sum(count) AS n_trips", "count(shape_id) AS n_shapes"))
    )
    trip_problems = _apply_checks(
        report_counts.join(schedule_counts, "scheduled_trip_id", "full"),
        "scheduled_trip_id",
        unknown_trip=("n_trips IS NULL", "n_reports"),
        ambiguous_trip=("n_shapes > 1", "n_trips"),
        trip_without_shape=("n_shapes = 0", "n_trips"),
    )

    trip_counts = trips.groupBy("shape_id").agg(expr("count(*) AS n_trips"))
    point_counts = shapes.groupBy("shape_id").agg(expr("count(*) AS n_points"))
    sequence_conflicts = (
        filter_valid_points(shapes)
        .groupBy("shape_id", "shape_pt_sequence")
        .agg(expr("min(lon) < max(lon) OR min(lat) < max(lat) AS has_clash"))
        .filter("has_clash")
        .select("shape_id", "has_clash")
        .distinct()
    )
    shape_problems = _apply_checks(
        trip_counts.join(
            point_counts.join(sequence_conflicts, "shape_id", "left"),
            "shape_id",
            "full",
        ),
        "shape_id",
        missing_shape=("n_points IS NULL", "n_trips"),
        unused_shape=("n_trips IS NULL", "n_points"),
        sequence_clash=("has_clash", "n_points"),
    )
    return trip_problems.unionByName(shape_problems)


def edge_network_problems(
    edges: DataFrame, ranges: DataFrame, roads: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Report each matched shape's sequence gaps, discontinuities, unknown ways, unranged edges and length ratio."""
    previous_end = "lag(struct(end_lon AS lon, end_lat AS lat)) OVER (PARTITION BY shape_id ORDER BY edge_seq_num)"
    known_ways = roads.selectExpr("way_id", "true AS is_known").distinct()
    return (
        ranges.join(edges.selectExpr(*EDGE_KEY, "length").distinct(), EDGE_KEY)
        .transform(lookup, known_ways, ["way_id"], "left")
        .selectExpr("*", f"{previous_end} AS previous")
        .groupBy("shape_id")
        .agg(
            *exprs(
                "count(*) AS n_edges",
                "greatest(max(edge_seq_num) + 1, 0) - count_if(edge_seq_num >= 0) AS n_missing",
                "count_if(previous.lon != start_lon OR previous.lat != start_lat) AS n_breaks",
                "count_if(is_known IS NULL) AS n_unknown_ways",
                f"count_if(NOT {HAS_WAY_RANGE}) AS n_unranged",
                "coalesce(sum(length), 0) AS matched_km",
            )
        )
        .join(lengths, "shape_id", "left")
        .selectExpr(
            "* EXCEPT (matched_km, length_km)",
            "try_divide(matched_km, length_km) AS length_ratio",
        )
    )


def match_quality(matches: DataFrame) -> DataFrame:
    """Compute map-matching quality metrics per route and day.

    Counts runs, reports, unmatched reports, interpolated edges and backward jumps, and summarises match distances.
    """
    previous_edge = (
        f"lag(if(interp = 0, edge_seq_num, NULL)) IGNORE NULLS OVER ({RUN_WINDOW_SPEC})"
    )
    return (
        matches.selectExpr(
            "run_id", "datetime", "edge_seq_num", "route_id", "interp", "dist_meters"
        )
        .distinct()
        .selectExpr(
            "*", "date(datetime) AS service_date", f"{previous_edge} AS previous_edge"
        )
        .groupBy("route_id", "service_date")
        .agg(
            *exprs(
                "count(DISTINCT run_id) AS n_runs",
                "count_if(interp = 0) AS n_reports",
                "count_if(interp = 0 AND edge_seq_num IS NULL) AS n_unmatched",
                "count_if(interp = 1) AS n_filled",
                "count_if(interp = 0 AND edge_seq_num < previous_edge) AS n_backward",
                "avg(dist_meters) FILTER (WHERE interp = 0) AS avg_dist_meters",
                "max(dist_meters) FILTER (WHERE interp = 0) AS max_dist_meters",
            )
        )
    )


def off_route_episodes(
    matches: DataFrame, min_reports: int = MIN_EPISODE_REPORTS
) -> DataFrame:
    """Find episodes of consecutive unmatched reports, with the edges where the run left and rejoined its route."""
    match_struct = "struct(edge_seq_num, deviation)"
    return (
        observed_rows(matches, "deviation")
        .selectExpr(
            "*",
            f"count(edge_seq_num) OVER ({RUN_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS spell",
            f"lag({match_struct}) OVER ({RUN_WINDOW_SPEC}) AS earlier",
            f"lead({match_struct}) OVER ({RUN_WINDOW_SPEC}) AS later",
        )
        .filter("edge_seq_num IS NULL")
        .groupBy("run_id", "spell")
        .agg(
            *exprs(
                "min(datetime) AS started_at",
                "max(datetime) AS ended_at",
                "count(*) AS n_reports",
                "min_by(earlier.edge_seq_num, datetime) AS left_edge",
                "max_by(later.edge_seq_num, datetime) AS rejoined_edge",
                "max_by(later.deviation, datetime) - min_by(earlier.deviation, datetime) AS deviation_change",
            )
        )
        .filter(f"n_reports >= {min_reports}")
        .drop("spell")
    )


def _apply_checks(
    entities: DataFrame, id_col: str, **checks: tuple[str, str]
) -> DataFrame:
    """Return one row per entity and failed check. Each check is a (failure condition, row count) SQL pair."""
    stack_args = ", ".join(
        f"'{problem}', {condition}, {n_rows}"
        for problem, (condition, n_rows) in checks.items()
    )
    return (
        entities.filter(f"{id_col} IS NOT NULL")
        .selectExpr(
            f"string({id_col}) AS entity_id",
            f"stack({len(checks)}, {stack_args}) AS (problem, applies, n_rows)",
        )
        .filter("applies")
        .select("problem", "entity_id", "n_rows")
    )
