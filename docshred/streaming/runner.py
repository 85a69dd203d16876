"""Shared source readers and query startup for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from docshred.session import call_with_settings
from docshred.sources.tables import MESSAGE_SCHEMA, UPLOAD_SCHEMA
from docshred.storage import join

CHECKPOINT_FOLDER = "_progress"

# No job drops late rows, so state is never evicted and must live on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader for new files of any age. By default Spark skips those a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_message_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the queue feed from a Parquet directory. The jobs accept any stream with the same schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(MESSAGE_SCHEMA)
        .parquet(input_dir)
    )


def read_upload_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the file upload feed from a Parquet directory."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(UPLOAD_SCHEMA)
        .parquet(input_dir)
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output`` and resumes from there on restart.

    ``interval`` is the trigger interval, such as ``"1 minute"``. With ``None`` the query processes all
    available input and then stops. The last batch before a crash is replayed, so ``write_batch`` must
    be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", join(output, CHECKPOINT_FOLDER))
    return call_with_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF, writer.start
    )
