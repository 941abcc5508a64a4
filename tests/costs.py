"""Collect stage metrics for a test's jobs from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageCost(NamedTuple):
    n_tasks: int
    shuffled_rows: int
    shuffled_bytes: int
    written_bytes: int
    read_rows: int


@contextmanager
def stage_costs(spark: SparkSession) -> Iterator[list[StageCost]]:
    """Yield a list that is populated on exit with metrics for every stage run in the block."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    costs = []
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield costs
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            stage = context._jsc.sc().statusStore().lastStageAttempt(stage_id)
            shuffle_metrics = stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
            io_metrics = stage.outputBytes(), stage.inputRecords()
            costs.append(
                StageCost(info.numCompletedTasks, *shuffle_metrics, *io_metrics)
            )
