"""Test helpers for counting Spark tasks and shuffles."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum number of tasks completed by any of its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return max(stage.numCompletedTasks for stage in stages)


def count_shuffles(df: DataFrame) -> int:
    """Return the number of shuffle exchanges in the physical plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("- Exchange ")
