"""Helpers for measuring task parallelism and partition skew."""

import uuid
from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from docshred.session import settings

# Tiny partitions split the sample data into many tasks per core, simulating a large input.
TINY_TASKS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
TINY_SCANS_CONF = {"spark.sql.files.maxPartitionBytes": "32k"}


def max_tasks_per_stage(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest number of completed tasks in any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    return max(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def max_cached_partition_fraction(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Return the row count of the largest cached partition as a fraction of the largest cached DataFrame.

    Runs ``action`` with ``TINY_TASKS_CONF`` and measures each DataFrame as it is unpersisted.
    """
    df_class, sizes = type(spark.range(0)), []
    unpersist = df_class.unpersist

    def record_and_unpersist(df):
        sizes.append(
            [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
            or [0]
        )
        return unpersist(df)

    with settings(spark, TINY_TASKS_CONF), patch.object(
        df_class, "unpersist", record_and_unpersist
    ):
        action()
    return max(map(max, sizes)) / max(map(sum, sizes))
