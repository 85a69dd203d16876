"""Validate messages or files before loading, and quarantine those that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    first,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    sha2,
    split,
    struct,
    substr,
    when,
)

from docshred.functions.arrays import evaluate_once
from docshred.functions.dates import parse_strict_date
from docshred.functions.keys import document_key
from docshred.functions.xml_tree import find_syntax_error
from docshred.operators.parse import parse_documents
from docshred.operators.relate import lookup_join
from docshred.operators.shred import all_tables, row_lists
from docshred.plans.layout import Element
from docshred.plans.policy import LAYOUT, POLICY, ROW_TAG
from docshred.sinks.parquet import write_tables
from docshred.sources.feeds import upload_documents
from docshred.workspace import cached

ACCEPTED_MESSAGES = "accepted_messages"
QUARANTINED_MESSAGES = "quarantined_messages"
FILE_LEDGER = "file_ledger"
QUARANTINED_FILES = "quarantined_files"
CONTEXT_CHARS = 30

_RAW_DATES_LAYOUT = Element(
    ROW_TAG,
    tuple(Element(c.tag, text="string") for c in LAYOUT.children if c.text == "date"),
)


def _add_error_details(quarantined_df: DataFrame) -> DataFrame:
    error = col("error")
    line = get(split("payload", r"\r\n?|\n"), error["line"] - 1)
    context = substr(
        line, greatest(error["column"] - CONTEXT_CHARS, lit(1)), lit(2 * CONTEXT_CHARS)
    )
    errors_df = quarantined_df.withColumn(
        "error",
        evaluate_once(when(col("status") == "malformed", find_syntax_error("payload"))),
    )
    return errors_df.select(
        *quarantined_df.columns, "error.*", context.alias("context")
    )


def validate_messages(messages: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write each distinct message, unchanged, to ``accepted_messages`` or ``quarantined_messages``.

    ``status`` is ``ok`` or the first failed check: ``empty``, ``malformed``, ``wrong_root``, or ``bad_date`` for
    a string that is not a valid calendar date. Missing or extra content does not fail validation.

    To help the sender fix it, a malformed message is quarantined with its first syntax error (``problem``,
    ``line`` and ``column``) and the surrounding text as ``context``.
    """
    dates = array(*(col("doc")[child.tag] for child in _RAW_DATES_LAYOUT.children))
    has_bad_date = exists(
        dates, lambda text: text.isNotNull() & parse_strict_date(text).isNull()
    )
    deduplicated_df = messages.groupBy(messages.columns).agg(
        count("*").alias("deliveries")
    )
    validated_df = parse_documents(
        deduplicated_df, "payload", _RAW_DATES_LAYOUT
    ).select(
        *deduplicated_df.columns,
        coalesce("fault", when(has_bad_date, "bad_date"), lit("ok")).alias("status"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    is_valid = col("status") == "ok"
    with cached(validated_df):
        quarantined_df = _add_error_details(validated_df.filter(~is_valid))
        return write_tables(
            {
                ACCEPTED_MESSAGES: validated_df.filter(is_valid),
                QUARANTINED_MESSAGES: quarantined_df,
            },
            output,
        )


def _classify_files(uploads: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each file's ``status`` and ``documents`` and ``broken`` counts. Duplicates are detected by SHA-256."""
    arrival_order = struct("landed_at", "file_id")
    files = uploads.select(
        "file_id", "file_name", "landed_at", sha2("content", 256).alias("digest")
    )
    counts_df = documents.groupBy("file_id").agg(
        count("*").alias("documents"), count_if(isnull("doc_key")).alias("broken")
    )
    status = (
        when(col("documents") == 0, "empty")
        .when(col("broken") > 0, "rejected")
        .when(arrival_order != col("first_arrival"), "repeat")
        .otherwise("loaded")
    )
    return (
        lookup_join(
            files,
            files.groupBy("digest").agg(F.min(arrival_order).alias("first_arrival")),
            "digest",
        )
        .join(counts_df, "file_id", "left")
        .fillna(0, ["documents", "broken"])
        .select("file_id", "file_name", status.alias("status"), "documents", "broken")
    )


def load_whole_files(uploads: DataFrame, output: str) -> dict[str, DataFrame]:
    """Load each uploaded file entirely or not at all, and record the outcome in ``file_ledger``.

    A file's status is ``empty``, ``rejected`` (has an invalid document), ``repeat`` (duplicates an earlier file's
    content) or ``loaded``. The ledger attributes each request to the first loaded file that contains it. Rejected
    files are stored unchanged in ``quarantined_files``. Returns the written tables.
    """
    doc, status = col("doc"), col("status")
    documents = upload_documents(uploads).select(
        "file_id",
        "landed_at",
        doc,
        when(doc.isNotNull(), document_key(doc, POLICY)).alias("doc_key"),
    )
    with cached(documents, eager=False), cached(
        _classify_files(uploads, documents)
    ) as file_status_df:
        requests = (
            lookup_join(
                documents,
                file_status_df.filter(status == "loaded"),
                "file_id",
                "left_semi",
            )
            .groupBy("doc_key")
            .agg(
                first(doc).alias("doc"),
                F.min(struct("landed_at", "file_id"))["file_id"].alias("file_id"),
            )
        )
        with cached(row_lists(requests, POLICY, "file_id")) as row_lists_df:
            request_counts_df = row_lists_df.groupBy("file_id").agg(
                count("*").alias("new_requests")
            )
            audit_tables = {
                FILE_LEDGER: file_status_df.join(
                    request_counts_df, "file_id", "left"
                ).fillna(0, ["new_requests"]),
                QUARANTINED_FILES: uploads.join(
                    file_status_df.filter(status == "rejected"), "file_id", "left_semi"
                ),
            }
            return write_tables(audit_tables | all_tables(row_lists_df, POLICY), output)
