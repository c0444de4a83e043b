"""Deduplication, change detection, validation and poll statistics for parsed feed snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.functions import exprs
from roadlag.functions.geometry import has_fix
from roadlag.operators.skew import lookup, anti_join
from roadlag.schemas import POLL_KEY, REPORT, REPORT_KEY

# Columns used to detect duplicate entries across consecutive snapshots.
REPORT_DEDUP_KEY = ["scheduled_trip_id", "vehicle_id", "datetime"]

MAX_REPORT_AGE = "INTERVAL 3600 SECONDS"
IS_TIMELY = f"abs(poll_ts - datetime) <= {MAX_REPORT_AGE}"

# Matches exactly one row per parsed snapshot.
IS_FIRST_ROW = "coalesce(entry_num, 0) = 0"
_IS_ENTRY = "entry_num IS NOT NULL"


def deduplicate_reports(snapshots: DataFrame) -> DataFrame:
    """Return one row per valid report, keeping the values, feed_id and poll_ts of its earliest entry."""
    value_cols = [name for name in (*REPORT, *POLL_KEY) if name not in REPORT_KEY]
    first_entry_expr = f"min_by(struct({', '.join(value_cols)}), struct(poll_ts, feed_id, entry_num)) AS entry"
    return (
        snapshots.filter("is_valid")
        .groupBy(*REPORT_KEY)
        .agg(expr(first_entry_expr))
        .selectExpr(*REPORT_KEY, "entry.*")
    )


def find_new_entries(snapshots: DataFrame, seed: DataFrame) -> DataFrame:
    """Return the entries that are absent from their feed's previous usable snapshot.

    A feed's first usable snapshot is compared with `seed`. Snapshots must be distinct. The lookback is
    one snapshot, so an entry that disappears and reappears counts as new again. The per-feed window
    sorts only poll timestamps, so its size is bounded by the time range rather than the entry count.
    """
    entries = snapshots.filter(_IS_ENTRY)
    previous_polls = (
        snapshots.filter(f"is_usable AND {IS_FIRST_ROW}")
        .selectExpr(
            *POLL_KEY,
            "lag(poll_ts) OVER (PARTITION BY feed_id ORDER BY poll_ts) AS seen_at",
        )
        .selectExpr("*", "if(seen_at IS NULL, NULL, feed_id) AS seen_in")
    )
    seen_entries = entries.selectExpr(
        *REPORT_DEDUP_KEY, "poll_ts AS seen_at", "feed_id AS seen_in"
    ).unionByName(seed.selectExpr(*REPORT_DEDUP_KEY), allowMissingColumns=True)
    entries_with_previous_poll = lookup(entries, previous_polls, POLL_KEY)
    return anti_join(
        entries_with_previous_poll,
        seen_entries,
        [*REPORT_DEDUP_KEY, "seen_at", "seen_in"],
    ).drop("seen_at", "seen_in")


def poll_stats(snapshots: DataFrame, seed: DataFrame) -> DataFrame:
    """Return each poll's is_usable flag and its pulled, new (see `find_new_entries`) and stale entry counts."""
    group_cols = [*POLL_KEY, "is_usable"]
    pulled_rows = snapshots.selectExpr(
        *group_cols, f"{_IS_ENTRY} AS is_pulled", "false AS is_new"
    )
    new_rows = find_new_entries(snapshots, seed).selectExpr(
        *group_cols, "false AS is_pulled", "true AS is_new"
    )
    return (
        pulled_rows.unionByName(new_rows)
        .groupBy(*group_cols)
        .agg(*exprs("count_if(is_pulled) AS n_pulled", "count_if(is_new) AS n_new"))
        .selectExpr("*", "n_pulled - n_new AS n_stale")
    )


def with_rejection_reason(snapshots: DataFrame) -> DataFrame:
    """Return all entries and unusable snapshots, with `reason` set to the first failed validation check.

    `content` holds the raw payload of rejected rows. Both columns are null for rows that pass.
    """
    reason_expr = f"""CASE
        WHEN NOT is_usable THEN 'bad_body'
        WHEN NOT is_valid THEN 'missing_key'
        WHEN NOT {has_fix()} OR abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position'
        WHEN deviation IS NULL THEN 'no_deviation'
        WHEN poll_ts - datetime > {MAX_REPORT_AGE} THEN 'old_report'
    END"""
    return snapshots.filter(f"{_IS_ENTRY} OR NOT is_usable").selectExpr(
        *POLL_KEY,
        "coalesce(entry_num, -1) AS entry_num",
        *REPORT,
        f"{reason_expr} AS reason",
        "if(reason IS NULL, NULL, coalesce(body, to_json(fields))) AS content",
    )
