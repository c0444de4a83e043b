"""Tests for scratch table cleanup and for isolation between jobs that share a Spark session."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from roadlag.session import run_concurrently, overridden
from roadlag.storage.paths import materialize, scratch_scope
from roadlag.streaming.feeds import Replay
from roadlag.streaming.ingest import ingest_position_feed
from tests.builders import entry, make_dataframe, make_report, snapshot
from tests.compare import collect_sorted


def _list_scratch_folders(spark, prefix: str) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(f"roadlag-*/{prefix}-*")
    )


def test_scope_deletes_its_tables_and_promotes_result_to_parent_scope(spark):
    source = materialize(spark.range(3), "before")
    with scratch_scope():
        with scratch_scope():
            steps = run_concurrently(
                spark,
                lambda: materialize(source, "step"),
                lambda: materialize(source, "step"),
            )
            result = materialize(
                steps[0].union(steps[1]), "result", outlives_scope=True
            )
            assert len(_list_scratch_folders(spark, "step")) == 2
        assert not _list_scratch_folders(spark, "step") and result.count() == 6
    assert not _list_scratch_folders(spark, "result") and source.count() == 3


def test_failed_step_is_cleaned_up_without_affecting_other_jobs(spark):
    with pytest.raises(
        Exception, match="bad row"
    ), scratch_scope(), ThreadPoolExecutor() as pool:
        other_job_df = pool.submit(materialize, spark.range(2), "theirs").result()
        materialize(
            spark.range(9).selectExpr("if(id = 8, raise_error('bad row'), id) AS id"),
            "failed",
        )
    assert not _list_scratch_folders(spark, "failed") and other_job_df.count() == 2


def test_ingestion_deletes_scratch_tables_of_completed_batches(spark, warehouse_of):
    # Synthetic snapshots, each with one more run than the previous one.
    snapshots = [
        snapshot(900 * n, *(entry(trip, 0) for trip in range(2, n + 3)))
        for n in range(3)
    ]
    folders_before = _list_scratch_folders(spark, "run-ids")
    warehouse = warehouse_of(bus_position=[make_report(1, 0, 1, 2)])
    added = ingest_position_feed(
        warehouse, Replay(make_dataframe(spark, "feed_snapshots", snapshots))
    )
    assert collect_sorted(added, "scheduled_trip_id") == [(2,), (3,), (4,)]
    assert _list_scratch_folders(spark, "run-ids") == folders_before


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.cbo.enabled"
    first = ExitStack()
    second = ExitStack()
    first.enter_context(overridden(spark, config_key, "true"))
    second.enter_context(overridden(spark, config_key, "true"))
    first.close()
    assert spark.conf.get(config_key) == "true"
    second.close()
    assert spark.conf.get(config_key) == "false"
