"""Helpers for measuring the shuffle and output bytes of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable


def shuffled_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return its shuffle write bytes, excluding unrelated concurrent jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def written_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the bytes its jobs write to files, including intermediate ones."""
    return sum(stage.outputBytes() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    tracked_ids = (stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id))
    return [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in tracked_ids]
