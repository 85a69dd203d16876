"""Match queue messages to uploaded files that contain the same request within a time tolerance.

A stream-stream join would either drop late rows or accumulate unbounded state for both feeds. Instead,
observations from each feed are stored in a narrow Parquet table partitioned by period, and each batch
reads only the periods within the tolerance of its own rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from docshred.functions.dates import to_micros
from docshred.operators.relate import lookup_join
from docshred.sinks.parquet import write_table
from docshred.sources.feeds import message_requests, parse_upload_requests
from docshred.sources.tables import read_partitions
from docshred.storage import Storage, join
from docshred.streaming.runner import start
from docshred.workspace import cached

OBSERVATIONS_TABLE = "sightings"
MATCHES_TABLE = "matches"
MATCH_TOLERANCE = timedelta(hours=48)
PARTITION_PERIOD = timedelta(days=14)

_OBSERVATION_KEY = ["queued", "source_id", "request_key", "seen_at"]
_MATCH_SCHEMA = "message_id bigint, file_id bigint, request_key string, received_at timestamp, landed_at timestamp, position int"


def _build_observations(
    requests: DataFrame, is_queued: bool, id_col: str, timestamp_col: str
) -> DataFrame:
    """Convert requests to observations. Times are stored as microseconds so Parquet statistics allow file skipping."""
    return requests.select(
        lit(is_queued).alias("queued"),
        col(id_col).alias("source_id"),
        col("doc_key").alias("request_key"),
        unix_micros(timestamp_col).alias("seen_at"),
        lit(0).alias("position") if is_queued else "position",
    )


def _join_within_tolerance(
    messages: DataFrame, files: DataFrame, tolerance_us: int
) -> DataFrame:
    """Join on request key and time bucket, so rows with a hot key are only compared with rows close in time."""
    bucket = floor(col("seen_at") / (tolerance_us + 1))
    left = messages.filter("queued").select(
        col("source_id").alias("message_id"),
        "request_key",
        col("seen_at").alias("received"),
        bucket.alias("slot"),
    )
    right = files.filter(~col("queued")).select(
        col("source_id").alias("file_id"),
        "request_key",
        col("seen_at").alias("landed"),
        "position",
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
    )
    return (
        lookup_join(left, right, ["request_key", "slot"])
        .filter(F.abs(col("landed") - col("received")) <= tolerance_us)
        .select(
            "message_id",
            "file_id",
            "request_key",
            timestamp_micros("received").alias("received_at"),
            timestamp_micros("landed").alias("landed_at"),
            "position",
        )
    )


def match_feeds(
    messages: DataFrame,
    uploads: DataFrame,
    output: str,
    interval: str | None = None,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> StreamingQuery:
    """Match messages and files with the same request, at most ``tolerance`` apart, and write each pair once.

    A pair is written by the batch in which its second record arrives, however far one feed lags behind the other.
    """
    tolerance_us = to_micros(tolerance)

    def period(offset_us: int = 0) -> Column:
        return floor((col("seen_at") + offset_us) / to_micros(PARTITION_PERIOD))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.groupBy(_OBSERVATION_KEY).agg(
            F.min("position").alias("position")
        )
        with cached(
            incoming.withColumns({"batch": lit(batch_id), "period": period()}),
            eager=False,
        ) as incoming:
            periods = (
                incoming.select(
                    explode(sequence(period(-tolerance_us), period(tolerance_us)))
                )
                .distinct()
                .collect()
            )
            if not periods:
                return
            # A replayed batch appends duplicate observations, which do not affect the min aggregations below.
            write_table(
                incoming.hint("rebalance", "period"),
                output,
                OBSERVATIONS_TABLE,
                "append",
                ["period"],
            )
            folders = [f"period={period_id}" for (period_id,) in periods]
            history = read_partitions(
                batch_df.sparkSession,
                join(output, OBSERVATIONS_TABLE),
                incoming.schema,
                folders,
            )
            candidates = (
                lookup_join(
                    history,
                    incoming.select("request_key").distinct(),
                    "request_key",
                    "left_semi",
                )
                .groupBy(_OBSERVATION_KEY)
                .agg(
                    F.min("position").alias("position"),
                    (F.min("batch") == batch_id).alias("new"),
                )
            )
            new = candidates.filter("new")
            old = candidates.filter(~col("new"))
            matches = _join_within_tolerance(new, candidates, tolerance_us).unionByName(
                _join_within_tolerance(old, new, tolerance_us)
            )
            write_table(matches, join(output, MATCHES_TABLE), f"batch={batch_id}")

    queue_observations = _build_observations(
        message_requests(messages), True, "message_id", "received_at"
    )
    file_observations = _build_observations(
        parse_upload_requests(uploads), False, "file_id", "landed_at"
    )
    return start(
        queue_observations.unionByName(file_observations),
        process_batch,
        output,
        interval,
    )


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read all matches written so far."""
    folders = [
        join(output, name)
        for name in Storage(spark, output).matching(output, MATCHES_TABLE)
    ]
    return spark.read.schema(_MATCH_SCHEMA).parquet(*folders).drop("batch")
