"""Partition sizing that uses all cores for parsing and hashing, which cost far more than compressed sizes suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docshred.session import small_tasks

# Estimated ratio of shuffle size to Parquet size. Shuffle data is compressed far less.
NESTED_EXPANSION_FACTOR = 8
FLAT_EXPANSION_FACTOR = 2


def scan_tasks(df: DataFrame) -> int:
    """Return the number of tasks in a file scan. This only plans the scan and reads no data."""
    return df.rdd.getNumPartitions()


def scan_parallelism(df: DataFrame) -> int:
    """Return the number of scan tasks, with a minimum of one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        0 if df.isStreaming else scan_tasks(df),
    )


def estimate_shuffle_partitions(df: DataFrame, expansion_factor: int) -> int:
    """Estimate the ``small_tasks`` partitions needed for a file scan at ``expansion_factor`` times its stored size."""
    with small_tasks(df.sparkSession):
        # A DataFrame is planned only once, so create a new one to pick up these settings.
        return expansion_factor * scan_tasks(df.select("*"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer. Larger scans are returned without a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or scan_tasks(df) >= num_cores
        else df.repartition(num_cores)
    )
