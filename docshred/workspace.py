"""Helpers to stage intermediate results on shared storage, cache them and run Spark actions concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docshred.session import call_with_settings, small_tasks
from docshred.storage import ScratchFolder, Storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 12

# Without this, Spark neither coalesces nor splits the shuffle partitions of a cached plan.
_ADAPTIVE_CACHING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Snappy cannot compress hex keys. Zstandard can, even at its fastest level.
_ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    shared_dir = get_shared_folder(spark)
    return Storage(spark, shared_dir).scratch_folder(shared_dir, f"docshred-{label}")


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is retained until the application ends."""
    return _create_scratch_folder(spark, label).path


def _through(
    df: DataFrame, path: str, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    df.write.options(**_ZSTD_WRITE_OPTIONS if dense else {}).parquet(
        path, mode="append", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(
    df: DataFrame, label: str, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files are retained until the application ends.

    This truncates lineage, keeps the rows stable if an executor is lost, and gives Spark accurate size
    statistics for choosing broadcast joins. See ``staged`` for ``dense``.
    """
    return _through(df, create_work_folder(df.sparkSession, label), partition_by, dense)


@contextmanager
def staged(
    df: DataFrame, label: str, partition_by: str | None = None, dense: bool = False
) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit. Filters on ``partition_by`` benefit from partition pruning.

    ``dense`` enables Zstandard compression, which is worthwhile for XML and for rows that are mostly keys.
    """
    with _create_scratch_folder(df.sparkSession, label) as staging_dir:
        yield _through(df, staging_dir, partition_by, dense)


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk and unpersist it on exit. Lost cache blocks are recomputed.

    The cache is materialized eagerly so that concurrent jobs do not each compute it. Pass
    ``eager=False`` when the first action scans the whole DataFrame anyway.

    A cached partition is many times its shuffled size and is never split again, so the body runs in ``small_tasks``.
    """
    with small_tasks(df.sparkSession):
        call_with_settings(df.sparkSession, _ADAPTIVE_CACHING_CONF, df.persist)
        try:
            if eager:
                df.count()
            yield df
        finally:
            df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs make full use of the cluster.

    On failure, pending actions are cancelled and running ones finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
