"""Reports on the queue feed, parsed with the declared layout. Each takes the ``policy_messages`` DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_extract,
    sha2,
    struct,
    unhex,
    when,
)

from docshred.functions.keys import document_json
from docshred.functions.text import trim_to_null
from docshred.operators.balance import ensure_min_partitions
from docshred.operators.parse import parse_documents
from docshred.operators.relate import lookup_join
from docshred.plans.layout import Element
from docshred.plans.policy import LAYOUT, POLICY
from docshred.sources.feeds import (
    distinct_messages,
    message_requests,
    parse_upload_requests,
)
from docshred.workspace import stage


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return each distinct parseable message with its top-level fields and the JSON hashed for its key."""
    return (
        parse_documents(distinct_messages(messages), "payload", LAYOUT)
        .filter(col("doc").isNotNull())
        .select(
            "message_id",
            col("doc.RequId").alias("requ_id"),
            col("doc.TransactionRequestDt._VALUE").alias("request_dt"),
            col("doc.TransactionEffectiveDt._VALUE").alias("effective_dt"),
            document_json(col("doc"), POLICY).alias("doc_json"),
        )
    )


def trace_broken_messages(messages: DataFrame) -> DataFrame:
    """Match malformed messages to parseable ones by RequId to identify requests that need resending.

    The RequId is extracted from the malformed payload if its element is intact. ``outcome`` is ``resent`` if
    a parseable message with that id arrived at the same time or later, ``only_earlier`` if all such messages
    arrived earlier, ``lost`` if there are none, and ``unidentified`` if no id could be extracted.
    """
    is_malformed = col("broken")
    last_parseable_at = col("last_readable")
    extracted_id = trim_to_null(
        regexp_extract("payload", r"<RequId(?:\s[^<>]*)?>([^<&]*)</RequId>", 1)
    )
    deliveries = stage(
        parse_documents(
            ensure_min_partitions(messages),
            "payload",
            Element(LAYOUT.tag, (LAYOUT.child("RequId"),)),
        )
        .withColumn("broken", col("fault").eqNullSafe("malformed"))
        .withColumn(
            "requ_id", when(is_malformed, extracted_id).otherwise(col("doc.RequId"))
        )
        .select("message_id", "sender_id", "received_at", "requ_id", is_malformed),
        "deliveries",
    )
    latest_parseable = (
        deliveries.filter(~is_malformed)
        .groupBy("requ_id")
        .agg(F.max("received_at").alias("last_readable"))
    )
    outcome = (
        when(isnull("requ_id"), "unidentified")
        .when(last_parseable_at.isNull(), "lost")
        .when(last_parseable_at < col("received_at"), "only_earlier")
        .otherwise("resent")
    )
    joined = lookup_join(
        deliveries.filter(is_malformed).distinct(), latest_parseable, "requ_id", "left"
    )
    return joined.select("message_id", "sender_id", "requ_id", outcome.alias("outcome"))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by request content, keeping the first delivery with delivery, message and payload variant counts.

    Only hashes are shuffled, never payloads. Counts are rolled up from messages to payload variants to
    requests with map-side partial aggregation at each step, so heavily duplicated requests do not cause skew.
    """
    delivery = struct("received_at", "message_id", "sender_id")
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("deliveries").alias("deliveries"),
    ]
    return (
        message_requests(messages)
        .groupBy(
            "doc_key",
            unhex(sha2("payload", 256)).alias("spelling"),
            delivery.alias("first"),
        )
        .agg(F.max("received_at").alias("last"), count("*").alias("deliveries"))
        .groupBy("doc_key", "spelling")
        .agg(*agg_exprs, count("*").alias("messages"))
        .groupBy("doc_key")
        .agg(
            *agg_exprs,
            F.sum("messages").alias("messages"),
            count("*").alias("spellings"),
        )
        .select(
            col("doc_key").alias("request_key"),
            "first.message_id",
            "first.sender_id",
            col("first.received_at").alias("first_received"),
            col("last").alias("last_received"),
            "deliveries",
            "messages",
            "spellings",
        )
    )


def reconcile_feeds(messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """Reconcile the queue and file feeds, returning version counts and a match status per RequId."""

    def select_versions(requests: DataFrame, from_queue: bool) -> DataFrame:
        return requests.select(
            col("doc.RequId").alias("requ_id"),
            "doc_key",
            lit(from_queue).alias("queued"),
        )

    queue_count = col("queue_versions")
    file_count = col("file_versions")
    shared_count = col("shared_versions")
    status = (
        when(file_count == 0, "queue_only")
        .when(queue_count == 0, "files_only")
        .when((shared_count == queue_count) & (shared_count == file_count), "same")
        .when(shared_count > 0, "overlap")
        .otherwise("different")
    )
    return (
        select_versions(message_requests(messages), True)
        .unionByName(select_versions(parse_upload_requests(uploads), False))
        .filter(col("requ_id").isNotNull())
        .groupBy("requ_id", "doc_key")
        .agg(bool_or("queued").alias("queued"), bool_or(~col("queued")).alias("filed"))
        .groupBy("requ_id")
        .agg(
            count_if("queued").alias("queue_versions"),
            count_if("filed").alias("file_versions"),
            count_if(col("queued") & col("filed")).alias("shared_versions"),
        )
        .withColumn("status", status)
    )
