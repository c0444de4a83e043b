"""Run operators: id assignment, latest positions, summaries and track simplification."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from roadlag.functions import exprs
from roadlag.functions.clock import descending_time_key, whole_seconds_between
from roadlag.functions.geodesy import with_geodesic_metres
from roadlag.functions.geometry import has_fix
from roadlag.operators.simplify import (
    POINTS_PER_TASK,
    TOLERANCE,
    simplify_to_indices,
    split_long_tracks,
)
from roadlag.operators.skew import spread, with_running_total
from roadlag.schemas import RUN_KEY
from roadlag.storage.paths import materialize

# Sort order for selecting a trip's latest report, including tie-breakers.
NEWEST_FIRST = [
    descending_time_key("datetime"),
    "vehicle_id",
    descending_time_key("trip_start_time"),
]

_RUN_KEY_SQL = ", ".join(RUN_KEY)


def extract_runs(reports: DataFrame) -> DataFrame:
    """Return one row per run in the stored reports: run_id, the run key and the latest report datetime."""
    return reports.groupBy("run_id", *RUN_KEY).agg(expr("max(datetime) AS datetime"))


def assign_run_ids(
    runs: DataFrame, taken: DataFrame | Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign distinct new runs an `id` that is unique across `runs` and the existing runs in `taken`.

    A run keeps its existing id or gets a hash of its key, so ids do not depend on how reports were
    batched. Hash collisions occur among billions of runs; colliding runs are rehashed with a new salt.
    `taken` may be a function that, given the candidate runs, returns all runs that could collide with them.
    """
    for attempt in itertools.count():
        hash_expr = f"shiftrightunsigned(xxhash64({_RUN_KEY_SQL}, {attempt}), 1)"
        candidates = materialize(
            runs.selectExpr(*RUN_KEY, f"coalesce(id, {hash_expr}) AS id"), "run-ids"
        )
        existing_runs = taken if isinstance(taken, DataFrame) else taken(candidates)
        same_id_runs = existing_runs.selectExpr(*RUN_KEY, "id").join(
            candidates, "id", "left_semi"
        )
        collisions = find_run_id_collisions(candidates.unionByName(same_id_runs))
        if collisions.isEmpty():
            return candidates
        flagged_runs = candidates.join(
            collisions.selectExpr("id", "true AS clashed"), "id", "left"
        )
        runs = flagged_runs.selectExpr(*RUN_KEY, "if(clashed, NULL, id) AS id")


def find_run_id_collisions(registry: DataFrame) -> DataFrame:
    """Return the ids assigned to more than one run."""
    flagged_ids = registry.groupBy("id").agg(
        expr(f"min(struct({_RUN_KEY_SQL})) != max(struct({_RUN_KEY_SQL})) AS is_shared")
    )
    return flagged_ids.filter("is_shared").select("id")


def with_run_ids(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Add run_id to the reports with an inner join to the registry on the run key."""
    return reports.join(registry.selectExpr(*RUN_KEY, "id AS run_id"), RUN_KEY)


def latest_positions(reports: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Return the latest report for each scheduled trip from a batch or streaming DataFrame.

    Ties are broken by the lowest vehicle_id, then the latest trip_start_time, then `tie_breakers` ascending.
    """
    sort_keys = [*NEWEST_FIRST, *tie_breakers]
    latest_expr = f"min_by(struct({', '.join(reports.columns)}), struct({', '.join(sort_keys)})) AS newest"
    return (
        reports.groupBy("scheduled_trip_id").agg(expr(latest_expr)).select("newest.*")
    )


def compute_run_spans(matches: DataFrame) -> DataFrame:
    """Return the distinct days on which each run has rows, along with its first_day and last_day."""
    run_days = matches.select("run_id", to_date("datetime").alias("day")).distinct()
    return run_days.groupBy("run_id").agg(
        *exprs(
            "min(day) AS first_day", "max(day) AS last_day", "collect_list(day) days"
        )
    )


def summarise_runs(reports: DataFrame) -> DataFrame:
    """Compute each run's time span, longest reporting gap, first and last deviation, and GPS distance in km."""
    window = "OVER (PARTITION BY run_id ORDER BY datetime)"
    fixes = reports.selectExpr(
        "run_id",
        "datetime",
        "deviation",
        f"if({has_fix()}, struct(lon, lat), NULL) AS fix",
    )
    fix_pairs = fixes.selectExpr(
        "*",
        f"lag(datetime) {window} AS previous_time",
        f"lag(fix) IGNORE NULLS {window} AS previous",
    )
    return (
        with_geodesic_metres(
            fix_pairs,
            ("previous.lon", "previous.lat"),
            ("fix.lon", "fix.lat"),
            "metres",
        )
        .groupBy("run_id")
        .agg(
            *exprs(
                "count(*) AS n_reports",
                "min(datetime) AS first_seen",
                "max(datetime) AS last_seen",
                f"max({whole_seconds_between('previous_time', 'datetime')}) AS max_gap_seconds",
                "min_by(deviation, datetime) FILTER (WHERE deviation IS NOT NULL) AS start_deviation",
                "max_by(deviation, datetime) FILTER (WHERE deviation IS NOT NULL) AS end_deviation",
                "coalesce(sum(metres), 0) / 1000 AS distance_km",
            )
        )
        .selectExpr(
            "* EXCEPT (distance_km)",
            "end_deviation - start_deviation AS deviation_change",
            "distance_km",
        )
    )


def simplify_run_traces(
    reports: DataFrame,
    tolerance: float = TOLERANCE,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Simplify each run's track to within `tolerance` degrees and return the retained GPS fixes.

    Tracks with more than `points_per_task` fixes are split across tasks without changing the result.
    """

    def simplify_tracks(points: DataFrame, *group_cols: str) -> DataFrame:
        return (
            spread(points, *group_cols)
            .groupBy(*group_cols)
            .agg(expr("sort_array(collect_list(fix)) AS track"))
            .withColumn("kept", simplify_to_indices("track", tolerance))
            .selectExpr(
                *group_cols,
                "posexplode(transform(kept, n -> track[n])) AS (point_num, fix)",
            )
        )

    fixes = reports.filter(has_fix()).selectExpr(
        "run_id", "struct(datetime, lon, lat, deviation) AS fix"
    )
    long_runs = fixes.groupBy("run_id").count().filter(f"count > {points_per_task:d}")
    if long_runs.isEmpty():
        retained_fixes = simplify_tracks(fixes, "run_id")
    else:
        chunks = split_long_tracks(
            fixes.join(long_runs, "run_id", "left_semi"),
            "run_id",
            tolerance,
            points_per_task,
        )
        # Drop duplicate boundary vertices: each chunk after the first starts with the previous chunk's last vertex.
        chunk_fixes = materialize(
            simplify_tracks(chunks, "run_id", "piece").filter(
                "piece IS NULL OR point_num > 0"
            ),
            "kept",
        )
        numbered_fixes = with_running_total(
            chunk_fixes, ["run_id"], ["point_num"], bucket="struct(piece)", value="1"
        )
        retained_fixes = simplify_tracks(
            fixes.join(long_runs, "run_id", "left_anti"), "run_id"
        )
        retained_fixes = retained_fixes.union(
            numbered_fixes.selectExpr("run_id", "int(running_total - 1)", "fix")
        )
    return retained_fixes.selectExpr(
        "run_id", "fix.datetime", "point_num", "fix.lon", "fix.lat", "fix.deviation"
    )
