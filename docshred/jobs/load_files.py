"""Main job: load a directory of XML files into relational Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from docshred.functions.keys import document_key
from docshred.operators.shred import all_tables, row_lists
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan
from docshred.sinks.parquet import write_tables
from docshred.sources.xml_files import (
    document_status,
    parse_closed_documents,
    read_documents,
)
from docshred.storage import Storage, join, require_output_outside_source
from docshred.workspace import cached, staged

REJECTED_DOCUMENTS = "rejected_documents"
DOCUMENT_SOURCES = "document_sources"
WITHDRAWN_FILES = "withdrawn_files"


def _parse_with_rejects(documents: DataFrame, plan: ShredPlan) -> DataFrame:
    """Parse the split documents, adding ``doc`` and ``doc_key`` on success and a ``rejected`` struct on failure."""
    doc = col("doc")
    rejected = struct(
        "file",
        "position",
        "encoding",
        document_status().alias("status"),
        "closed",
        "xml",
    )
    return parse_closed_documents(documents, plan.layout).withColumns(
        {
            "doc_key": when(doc.isNotNull(), document_key(doc, plan)),
            "rejected": when(doc.isNull(), rejected),
        }
    )


def _build_outcomes(
    parsed_df: DataFrame, plan: ShredPlan, labels: Mapping[str, Column]
) -> DataFrame:
    deduplicated_df = parsed_df.select("doc", "doc_key", "rejected").dropDuplicates(
        ["doc_key", "rejected"]
    )
    return row_lists(
        deduplicated_df.withColumns(dict(labels)), plan, "doc_key", "rejected", *labels
    )


def shred_or_reject(
    documents: DataFrame, plan: ShredPlan, labels: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``doc_key`` and ``row_lists`` per distinct valid document, and a ``rejected`` struct per invalid one.

    Both share one DataFrame so that the files are read and parsed only once. ``labels`` are additional
    columns derived from ``doc``.
    """
    return _build_outcomes(_parse_with_rejects(documents, plan), plan, labels or {})


def accepted_documents(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("doc_key").isNotNull()).drop("rejected")


def rejected_documents(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("doc_key").isNull()).select("rejected.*")


def _write_outcomes(
    outcomes: DataFrame, output: str, plan: ShredPlan, **extra_tables: DataFrame
) -> dict[str, DataFrame]:
    with cached(outcomes):
        tables = all_tables(outcomes, plan) | {
            REJECTED_DOCUMENTS: rejected_documents(outcomes)
        }
        return write_tables(tables | extra_tables, output)


def load_xml_files(
    spark: SparkSession,
    source: str,
    output: str,
    plan: ShredPlan = POLICY,
    record_sources: bool = False,
) -> dict[str, DataFrame]:
    """Shred all documents in ``source`` into the plan's tables, overwriting existing output.

    Documents are deduplicated by content, regardless of source file, formatting or encoding. Malformed and
    undecodable ones go to ``rejected_documents`` with their file and position. Returns the written tables.

    With ``record_sources``, the lineage table ``document_sources`` lists every document in every file with its
    ``encoding``, ``status`` and ``request_key``. This needs an extra staging table but lets files be withdrawn later.
    If the output already has a lineage table, it is always rewritten so that it never goes stale.
    """
    require_output_outside_source(spark, source, output)
    parsed_df = _parse_with_rejects(
        read_documents(spark, source, plan.layout.tag), plan
    )
    if not (
        record_sources or Storage(spark, output).exists(join(output, DOCUMENT_SOURCES))
    ):
        return _write_outcomes(_build_outcomes(parsed_df, plan, {}), output, plan)
    source_columns = "file", "position", "encoding"
    with staged(
        parsed_df.select(*source_columns, "doc", "doc_key", "rejected"), "documents"
    ) as documents:
        status = coalesce("rejected.status", lit("loaded")).alias("status")
        sources = documents.select(
            *source_columns, status, col("doc_key").alias("request_key")
        )
        lineage_tables = {
            DOCUMENT_SOURCES: sources,
            WITHDRAWN_FILES: sources.select("file").limit(0),
        }
        return _write_outcomes(
            _build_outcomes(documents, plan, {}), output, plan, **lineage_tables
        )
