"""Parse the queue and upload request feeds into keyed documents or element lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, explode, sha1, sort_array, split, unhex

from docshred.functions.elements import path_set
from docshred.operators.balance import scan_parallelism, ensure_min_partitions
from docshred.operators.parse import parse_documents, parse_elements
from docshred.operators.shred import with_document_key
from docshred.plans.policy import POLICY, ROW_TAG
from docshred.plans.tables import ShredPlan
from docshred.sources.xml_files import parse_closed_documents, split_documents
from docshred.workspace import stage


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Rows with the same ID are identical, so any one can be kept."""
    return messages.dropDuplicates(["message_id"])


def message_elements(
    messages: DataFrame, root: str | None = ROW_TAG, path_depth: int | None = None
) -> DataFrame:
    """Return deduplicated, well-formed messages with their ``elements``. ``root=None`` accepts any root tag."""
    return parse_elements(distinct_messages(messages), "payload", root, path_depth)


def delivery_elements(
    messages: DataFrame, root: str | None = ROW_TAG, path_depth: int | None = None
) -> DataFrame:
    """Like ``message_elements``, but keep redeliveries so callers can deduplicate on narrower rows."""
    return parse_elements(ensure_min_partitions(messages), "payload", root, path_depth)


def request_shapes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct requests with ``received_at`` and ``shape_key``, and one row per shape and ``path``.

    A shape is a set of paths. Payloads are parsed in the scan stage without being shuffled, and a shape shared by
    many messages is listed once.
    """
    shape = array_join(sort_array(path_set("elements")), " ")
    staged = stage(
        delivery_elements(messages).select(
            "message_id", "received_at", shape.alias("shape")
        ),
        "shapes",
    )
    shape_key = unhex(sha1("shape")).alias("shape_key")
    paths = (
        staged.select("shape")
        .distinct()
        .select(shape_key, explode(split("shape", " ")).alias("path"))
    )
    return staged.select("message_id", "received_at", shape_key).distinct(), paths


def message_requests(messages: DataFrame, plan: ShredPlan = POLICY) -> DataFrame:
    """Return each parseable delivery with its ``doc`` and ``doc_key``. Payloads are parsed in the scan stage."""
    return with_document_key(
        parse_documents(ensure_min_partitions(messages), "payload", plan.layout), plan
    ).drop("fault")


def upload_documents(uploads: DataFrame) -> DataFrame:
    """Split uploads into documents with their ``position`` and parsed ``doc`` (null if malformed).

    One upload may contain a large share of all documents, so they are repartitioned before parsing to avoid skew.
    """
    documents = split_documents(uploads, "content", ROW_TAG).repartition(
        scan_parallelism(uploads), "file_id", "position"
    )
    return parse_closed_documents(documents, POLICY.layout)


def parse_upload_requests(uploads: DataFrame) -> DataFrame:
    """Return each well-formed uploaded document with its ``position``, ``doc`` and ``doc_key``."""
    return with_document_key(upload_documents(uploads), POLICY)
