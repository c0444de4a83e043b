"""Compute time headways and distances between consecutive buses on a route."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs, not_null
from roadlag.functions.clock import floor_time, whole_seconds_between
from roadlag.operators.delay import edge_entries
from roadlag.operators.edges import with_edge_offsets
from roadlag.operators.skew import lookup, with_neighbour
from roadlag.schemas import EDGE_KEY

BUNCHING_THRESHOLD_SECONDS = 120

_ROUTE_EDGE_KEY = ["route_id", *EDGE_KEY]


def compute_headways(matches: DataFrame) -> DataFrame:
    """Compute the headway between each run's edge arrival and the previous one on the same route, edge and day."""
    return _with_previous_run(_get_edge_arrivals(matches))


def with_headways(matches: DataFrame, edges: DataFrame) -> DataFrame:
    """Deduplicate match rows and add the edge entry time (entered_at), previous run and headway.

    Entry times are interpolated between reports where possible and truncated to whole seconds.
    """
    run_edge_key = ["run_id", *EDGE_KEY]
    entry_time = "(datetime + CAST(seconds_after AS decimal(18,6)) * INTERVAL 1 SECOND)"
    entries = (
        edge_entries(matches, edges)
        .groupBy(*run_edge_key)
        .agg(expr(f"min({entry_time}) AS entry"))
    )
    arrivals = _get_edge_arrivals(matches).join(entries, run_edge_key, "left")
    headways = _with_previous_run(
        arrivals.withColumn(
            "arrived_at", expr(f"nvl({floor_time('entry', 1)}, arrived_at)")
        )
    )
    renamed_headways = headways.withColumnsRenamed(
        {"arrived_at": "entered_at", "headway_seconds": "headway"}
    )
    return (
        matches.drop("headway")
        .distinct()
        .join(renamed_headways, ["route_id", *run_edge_key], "left")
    )


def compute_headway_regularity(
    headways: DataFrame, bunching_seconds: int = BUNCHING_THRESHOLD_SECONDS
) -> DataFrame:
    """Aggregate the output of `compute_headways` by route, shape and hour.

    expected_wait is the mean wait for passengers arriving at random, so longer headways carry more weight.
    """
    return (
        headways.filter("headway_seconds IS NOT NULL")
        .groupBy(
            "route_id",
            "shape_id",
            expr(f"{floor_time('arrived_at', 3600)} AS hour_start"),
        )
        .agg(
            *exprs(
                "count(*) AS n_headways",
                f"count_if(headway_seconds < {bunching_seconds}) AS n_bunched",
                "avg(headway_seconds) AS avg_headway",
                "max(headway_seconds) AS max_headway",
                "try_divide(sum(headway_seconds * headway_seconds), 2 * sum(headway_seconds)) AS expected_wait",
            )
        )
    )


def compute_vehicle_spacing(matches: DataFrame, edges: DataFrame) -> DataFrame:
    """For each run and minute, find the run ahead on the same route and shape, and the gap in km along the edges."""
    observed = matches.filter(f"interp = 0 AND {not_null(*EDGE_KEY)}")
    group_keys = ["route_id", "shape_id", "minute_start"]
    positions = (
        observed.selectExpr("*", f"{floor_time('datetime', 60)} AS minute_start")
        .groupBy(*group_keys, "run_id")
        .agg(expr("max_by(edge_seq_num, datetime) AS edge_seq_num"))
    )
    return with_neighbour(
        lookup(positions, _compute_edge_offsets(observed, edges), EDGE_KEY),
        group_keys,
        item="struct(edge_seq_num, run_id, start_km)",
        bucket="edge_seq_num",
        name="leader",
        following=True,
    ).selectExpr(
        *group_keys,
        "run_id",
        "edge_seq_num",
        "leader.run_id AS leader_run_id",
        "leader.start_km - start_km AS gap_km",
    )


def _get_edge_arrivals(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(not_null(*EDGE_KEY))
        .groupBy(*_ROUTE_EDGE_KEY, "run_id")
        .agg(expr("min(datetime) AS arrived_at"))
    )


def _with_previous_run(arrivals: DataFrame) -> DataFrame:
    return with_neighbour(
        arrivals.selectExpr("*", "date(arrived_at) AS service_date"),
        [*_ROUTE_EDGE_KEY, "service_date"],
        item="struct(arrived_at, run_id)",
        bucket="hour(arrived_at)",
        name="previous",
    ).selectExpr(
        *_ROUTE_EDGE_KEY,
        "run_id",
        "arrived_at",
        "previous.run_id AS previous_run_id",
        f"{whole_seconds_between('previous.arrived_at', 'arrived_at')} AS headway_seconds",
    )


def _compute_edge_offsets(matches: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the stored edge lengths preceding each edge, including edges in `matches` that are no longer stored."""
    all_edges = edges.selectExpr(*EDGE_KEY, "length").unionByName(
        matches.selectExpr(*EDGE_KEY), allowMissingColumns=True
    )
    edge_lengths = all_edges.groupBy(*EDGE_KEY).agg(expr("max(length) AS length"))
    return with_edge_offsets(edge_lengths).selectExpr(*EDGE_KEY, "start_km")
