"""Helpers for collecting Spark stage metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def rows_scanned(spark):
    """Yield a list that is filled on exit with the input row count of each stage that read rows from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    row_counts.extend(
        count
        for stage_id in sorted(stage_ids)
        if (count := status_store.lastStageAttempt(stage_id).inputRecords())
    )
