"""Read the stage metrics of a Spark action from the session's status store."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    jvm_context.addJobTag(job_tag)
    try:
        action()
    finally:
        jvm_context.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = jvm_context.statusTracker()
    jobs = (
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]
