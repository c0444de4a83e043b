"""Measure the input and shuffle row counts of an action using Spark task metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from roadlag.session import overridden


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle rows written by `action`, with automatic broadcast joins disabled to simulate large tables."""
    return _sum_metric(spark, action, "shuffleWriteRecords")


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that `action` reads from files."""
    return _sum_metric(spark, action, "inputRecords")


def _sum_metric(spark: SparkSession, action: Callable[[], object], metric: str) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long sessions soon evict skipped stages from the status store. They wrote nothing, so ignoring them is safe.
    retained_stages = filter(tracker.getStageInfo, stages)
    total = sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage), metric)()
        for stage in retained_stages
    )
    assert total > 0
    return total
