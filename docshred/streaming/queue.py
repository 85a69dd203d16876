"""Tables that follow the live queue.

None of these jobs has a watermark. Messages come weeks late and must still count, so each result is
built from minima, maxima and sums, which come out the same in any order and across any batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from docshred.functions.dates import (
    to_micros,
    micros_between,
    month_label,
    time_bucket,
    utc_day,
)
from docshred.functions.elements import unmapped_paths
from docshred.operators.parse import parse_documents, parse_elements
from docshred.operators.relate import max_row_per_key, min_row_per_key
from docshred.plans.layout import Element
from docshred.plans.policy import LAYOUT, ROW_TAG
from docshred.sinks.keyed_table import PARTITION, KeyedTable
from docshred.sources.feeds import message_requests
from docshred.streaming.runner import start
from docshred.workspace import cached

LATENESS_THRESHOLD = timedelta(hours=1)
SESSION_GAP = timedelta(hours=24)
UNKNOWN_SENDER_ID = -1


def latest_requests_table(output: str) -> KeyedTable:
    columns = "requ_id string, message_id bigint, version_at timestamp, request_key string, effective_dt date"
    return KeyedTable(output, ["requ_id"], columns)


def track_latest_requests(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep the current version of each RequId: the one sent last, whenever it arrives."""
    versions = message_requests(messages).select(
        col("doc.RequId").alias("requ_id"),
        coalesce("sent_at", "received_at").alias("version_at"),
        "message_id",
        col("doc_key").alias("request_key"),
        col("doc.TransactionEffectiveDt._VALUE").alias("effective_dt"),
    )
    latest = max_row_per_key(versions.filter(col("requ_id").isNotNull()), ["requ_id"])
    return start(latest, latest_requests_table(output).upsert, output, every)


def daily_intake_table(output: str) -> KeyedTable:
    columns = "sent_day date, sender_id bigint, messages bigint, unreadable bigint, late bigint, payload_bytes bigint"
    return KeyedTable(output, ["sent_day", "sender_id"], columns)


def track_daily_intake(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep per day and sender how many messages came, how many were unreadable or late, and their bytes.

    A redelivery counts once. For that only its id is remembered, and no payload is shuffled.
    """
    figures = (
        parse_documents(messages, "payload", Element(ROW_TAG))
        .select(
            "message_id",
            utc_day(coalesce("sent_at", "received_at")).alias("sent_day"),
            coalesce("sender_id", lit(UNKNOWN_SENDER_ID)).alias("sender_id"),
            col("fault").isNotNull().alias("unreadable"),
            (
                micros_between("sent_at", "received_at") > to_micros(LATENESS_THRESHOLD)
            ).alias("late"),
            coalesce(octet_length("payload"), lit(0)).alias("payload_bytes"),
        )
        .dropDuplicates(["message_id"])
        .groupBy("sent_day", "sender_id")
        .agg(
            count("*").alias("messages"),
            count_if("unreadable").alias("unreadable"),
            count_if("late").alias("late"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )
    return start(figures, daily_intake_table(output).upsert, output, every)


def unmapped_alerts_table(output: str) -> KeyedTable:
    columns = (
        "path string, reason string, first_message_id bigint, first_sender_id bigint, "
        "first_seen timestamp, last_seen timestamp"
    )
    return KeyedTable(output, ["path"], columns)


def track_unmapped_paths(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep one alert per path that the declared layout would drop, with who first sent it and when."""
    sightings = (
        parse_elements(messages, "payload", ROW_TAG, LAYOUT.height)
        .select(
            col("received_at").alias("first_seen"),
            col("message_id").alias("first_message_id"),
            col("sender_id").alias("first_sender_id"),
            inline(unmapped_paths(col("elements"), LAYOUT)),
        )
        .drop("occurrences")
    )
    alerts = min_row_per_key(
        sightings, ["path"], F.max("first_seen").alias("last_seen")
    )
    return start(alerts, unmapped_alerts_table(output).upsert, output, every)


def request_runs_table(output: str) -> KeyedTable:
    columns = "request_key string, first_received timestamp, last_received timestamp, message_id bigint, deliveries bigint"
    return KeyedTable(output, ["request_key"], columns, partitioned=True)


def _aggregate_sessions(runs: DataFrame, part: str) -> DataFrame:
    """Make one run of all runs that share their request and their value of ``part``."""
    first = F.min(struct("first_received", "message_id"))
    return (
        runs.groupBy("request_key", PARTITION, part)
        .agg(
            first["first_received"].alias("first_received"),
            F.max("last_received").alias("last_received"),
            first["message_id"].alias("message_id"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop(part)
    )


def _merge_sessions(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Merge the runs of a request that overlap or lie within ``gap`` of each other."""
    in_order = Window.partitionBy("request_key").orderBy("first_received")
    reached = F.max("last_received").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    apart = runs.withColumn(
        "apart", micros_between(reached, "first_received") > to_micros(gap)
    )
    return _aggregate_sessions(
        apart.withColumn("run", count_if("apart").over(in_order)), "run"
    )


def track_request_runs(
    messages: DataFrame,
    output: str,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Pass each request on once per run of copies; a pause longer than ``gap`` starts a new run.

    Copies in one time slot as wide as the gap are surely of one run and are folded first, so even a
    request with countless copies has one row per slot. These rows are merged with the stored runs of
    the same requests, which lets a late copy extend a run or bridge two. The runs are kept by
    request month, so a batch reads only the months of its own requests.
    """
    table = request_runs_table(output)
    copies = message_requests(messages).select(
        col("doc_key").alias("request_key"),
        month_label(col("doc.TransactionRequestDt._VALUE")).alias(PARTITION),
        col("received_at").alias("first_received"),
        col("received_at").alias("last_received"),
        "message_id",
        lit(1).alias("deliveries"),
        time_bucket("received_at", gap).alias("slot"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Once cached its size is known, so a small batch picks its stored runs without shuffling the table.
        with cached(_aggregate_sessions(batch, "slot")) as arrived:
            earlier = table.as_of(batch.sparkSession, batch_id - 1, only=arrived)
            table.upsert(_merge_sessions(arrived.unionByName(earlier), gap), batch_id)

    return start(copies, merge, output, every)
