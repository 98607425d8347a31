"""Test helpers for inspecting Spark task counts and intermediate tables."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from dockcast.scratch import get_shared_folder


def count_tasks_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of tasks in each of its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info]


def get_intermediate_table_columns(
    spark: SparkSession, action: Callable[[], object]
) -> list[list[str]]:
    """Run an action and return the column names of each intermediate table it materializes."""
    folder = Path(get_shared_folder(spark))
    existing_paths = set(folder.iterdir())
    action()
    return [
        spark.read.parquet(str(path)).columns
        for path in set(folder.iterdir()) - existing_paths
    ]
