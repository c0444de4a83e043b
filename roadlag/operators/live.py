"""Aggregates that the streaming jobs update incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs
from roadlag.functions.clock import floor_time
from roadlag.operators.runs import NEWEST_FIRST
from roadlag.schemas import EDGE_KEY, REPORT, RUN_KEY

WINDOW_SECONDS = 300
SESSION_GAP_SECONDS = 120

WINDOW_KEY = ["route_short_name", "window_start"]
VISIT_KEY = [*RUN_KEY, *EDGE_KEY]


def with_window_start(reports: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add the start of the tumbling window that contains each report's datetime."""
    return reports.selectExpr("*", f"{floor_time('datetime', seconds)} AS window_start")


def aggregate_route_delay_windows(windowed_reports: DataFrame) -> DataFrame:
    """Compute report and vehicle counts and the mean and maximum deviation per route and window."""
    return windowed_reports.groupBy(*WINDOW_KEY).agg(
        *exprs(
            "count(*) AS n_reports",
            "count(DISTINCT vehicle_id) AS n_vehicles",
            "avg(deviation) AS avg_deviation",
            "max(deviation) AS max_deviation",
        )
    )


def build_partial_sessions(
    reports: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate reports into partial sessions, using `gap_seconds` buckets too short to contain a session break."""
    return (
        reports.groupBy(
            "vehicle_id", expr(f"{floor_time('datetime', gap_seconds)} AS slot")
        )
        .agg(
            *exprs(
                "min(datetime) AS started_at",
                "max(datetime) AS ended_at",
                "count(*) AS n_reports",
                "collect_set(scheduled_trip_id) AS trips",
            )
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each vehicle's sessions that overlap or are at most `gap_seconds` apart."""
    window = "PARTITION BY vehicle_id ORDER BY started_at, ended_at"
    previous_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"started_at - {previous_end} > INTERVAL {gap_seconds} SECONDS AS after_silence",
        )
        .selectExpr("*", f"count_if(after_silence) OVER ({window}) AS session")
        .groupBy("vehicle_id", "session")
        .agg(
            *exprs(
                "min(started_at) AS started_at",
                "max(ended_at) AS ended_at",
                "sum(n_reports) AS n_reports",
                "array_distinct(flatten(collect_list(trips))) AS trips",
            )
        )
        .drop("session")
    )


def compute_histogram_deltas(snapped_reports: DataFrame, is_new: str) -> DataFrame:
    """How new reports alter the tally of changes per edge: shape_id, edge_seq_num, deviation_change, n_runs.

    `snapped` holds all reports of the visits (a run on an edge) that got a new one. Each visit takes
    back its old change with -1 and enters its new one with +1.
    """

    def change_expr(condition: str) -> str:
        timestamp = f"if({condition}, datetime, NULL)"
        return f"if(count({timestamp}) > 1, max_by(deviation, {timestamp}) - min_by(deviation, {timestamp}), NULL)"

    return (
        snapped_reports.groupBy(*VISIT_KEY)
        .agg(
            *exprs(
                f"{change_expr('true')} AS revised",
                f"{change_expr(f'NOT ({is_new})')} AS withdrawn",
            )
        )
        .selectExpr(
            *EDGE_KEY,
            "stack(2, revised, 1L, withdrawn, -1L) AS (deviation_change, n_runs)",
        )
        .filter("deviation_change IS NOT NULL")
    )


def merge_histograms(histograms: DataFrame) -> DataFrame:
    """Sum histograms and their deltas. Unlike a running maximum, a histogram supports retractions."""
    return (
        histograms.groupBy(*EDGE_KEY, "deviation_change")
        .agg(expr("sum(n_runs) AS n_runs"))
        .filter("n_runs != 0")
    )


def compute_edge_stats(histogram: DataFrame) -> DataFrame:
    """Return the count, mean, maximum and histogram of the deviation changes on each edge."""
    return histogram.groupBy(*EDGE_KEY).agg(
        *exprs(
            "sum(n_runs) AS n_runs",
            "sum(deviation_change * n_runs) / sum(n_runs) AS avg_deviation_change",
            "max(deviation_change) AS max_deviation_change",
            "collect_list(struct(deviation_change, n_runs)) AS tally",
        )
    )


def update_timeline(current_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each trip's current SCD Type 2 row and the new rows from `reports`, with version, valid_from and valid_to.

    A report starts a version at its poll_ts if it is newer than all others polled at or before that time. A report from
    a late-arriving snapshot takes effect no earlier than the current version, so closed versions never change.
    """
    trip_key = "scheduled_trip_id"
    report = f"struct({', '.join(REPORT)}) AS report"
    sort_key = f"struct({', '.join(f'{field} AS by_{i}' for i, field in enumerate(NEWEST_FIRST))}) AS claim"
    updates = reports.join(
        current_df.select(trip_key, "valid_from"), trip_key, "left"
    ).selectExpr(
        trip_key,
        "greatest(poll_ts, valid_from) AS valid_from",
        "int(NULL) AS version",
        "poll_ts",
        sort_key,
        report,
    )
    window = f"PARTITION BY {trip_key} ORDER BY valid_from"
    latest = "min_by(report, struct(claim, poll_ts)) AS report"
    return (
        current_df.selectExpr(trip_key, "valid_from", "version", sort_key, report)
        .unionByName(updates, allowMissingColumns=True)
        .groupBy(trip_key, "valid_from")
        .agg(*exprs("min(claim) AS claim", latest, "max(version) AS version"))
        .selectExpr(
            "*",
            f"min(claim) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS to_beat",
        )
        .filter("to_beat IS NULL OR claim < to_beat")
        .selectExpr(
            "report.*",
            f"coalesce(max(version) OVER ({window}), 1) + row_number() OVER ({window}) - 1 AS version",
            "valid_from",
            f"lead(valid_from) OVER ({window}) AS valid_to",
        )
    )
