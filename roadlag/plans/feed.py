"""Batch jobs that validate landed feed snapshots and register their runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadlag.operators.polls import deduplicate_reports, with_rejection_reason
from roadlag.operators.runs import assign_run_ids, find_run_id_collisions, with_run_ids
from roadlag.schemas import RUN_KEY
from roadlag.session import cached, run_concurrently
from roadlag.sources.feed import deduplicate_snapshots, parse_snapshots
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import Warehouse


def quarantine_feed_entries(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Write valid entries to `sound_feed_entries` and rejected entries to `feed_quarantine`; return the latter."""
    with cached(
        with_rejection_reason(parse_snapshots(deduplicate_snapshots(snapshots)))
    ) as entries:
        valid_entries = entries.filter("reason IS NULL").drop("content", "reason")
        rejected_entries, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("feed_quarantine").replace(
                entries.filter("reason IS NOT NULL")
            ),
            lambda: warehouse.table("sound_feed_entries").replace(valid_entries),
        )
    return rejected_entries


def register_runs(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Append new runs to `trip_run_vehicle` and write the snapshots' reports, with run IDs, to `feed_reports`.

    Returns the merged registry with each run's stored_id, is_new and n_feed_reports. Raises ValueError
    if two runs share an ID.
    """
    table = warehouse.table("trip_run_vehicle")
    existing_runs = table.read_or_empty()
    reports = materialize(
        deduplicate_reports(parse_snapshots(deduplicate_snapshots(snapshots))),
        "reports",
    )
    new_runs = (
        reports.selectExpr(*RUN_KEY)
        .distinct()
        .join(existing_runs, RUN_KEY, "left_anti")
    )
    table.append(
        assign_run_ids(new_runs.selectExpr("*", "bigint(NULL) AS id"), existing_runs)
    )

    registry = table.read()
    if collision := find_run_id_collisions(registry).first():
        raise ValueError(f"several runs of trip_run_vehicle have the id {collision.id}")
    reports_with_ids = warehouse.table("feed_reports").replace(
        with_run_ids(reports, registry)
    )

    report_counts = reports_with_ids.groupBy(expr("run_id AS id")).count()
    return (
        registry.join(existing_runs.selectExpr("id", "id AS stored_id"), "id", "left")
        .join(report_counts, "id", "left")
        .selectExpr(
            *RUN_KEY,
            "id",
            "stored_id",
            "stored_id IS NULL AS is_new",
            "coalesce(count, 0) AS n_feed_reports",
        )
    )
