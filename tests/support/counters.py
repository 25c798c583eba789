"""Helpers for capturing Spark stage metrics, such as rows read and bytes shuffled."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block, ordered by stage ID."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        jvm_sc.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, sorted(stage_ids)),
    )
    stages += [stage for stage in attempts if stage.numCompleteTasks()]
