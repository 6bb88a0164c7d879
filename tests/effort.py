"""Helpers for measuring how many rows a Spark job reads and shuffles."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the Spark actions run in the block. They are populated when the block exits."""
    metrics = ExecutionMetrics()
    job_tag = uuid.uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
