"""Helpers for checking how many Spark tasks a query splits its input into."""

import uuid
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


def _next_job_id(spark: SparkSession) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return max(sc.statusTracker().getJobIdsForGroup(job_group))


def assert_tasks_scale_with_input(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str
) -> None:
    """Assert that the query uses more tasks, not larger ones, when the input is too large for one task per core."""
    min_tasks = 2 * spark.sparkContext.defaultParallelism + 8
    tracker = spark.sparkContext.statusTracker()
    task_bytes = Path(data_dir, "raw_trips.parquet").stat().st_size // min_tasks
    first_job_id = _next_job_id(spark)
    with patch("tripflow.session._TRIP_BYTES_PER_SCAN_TASK", task_bytes):
        assert query(spark.newSession(), data_dir).collect()
    stage_ids = [
        stage_id
        for job_id in range(first_job_id, _next_job_id(spark))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        >= min_tasks
    )
