"""Migrate the legacy loader's tables to content-based keys so that new loads can be appended to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshred.operators.shred import all_tables, with_document_key, row_lists
from docshred.plans.policy import POLICY
from docshred.reports.stored_views import rebuild_documents
from docshred.sinks.parquet import write_tables
from docshred.sources.tables import read_stored
from docshred.storage import require_output_outside_source
from docshred.workspace import cached, staged

REQUEST_KEY_MAP = "request_key_map"


def migrate_stored(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Rebuild nested documents from the stored tables and shred them into the eight policy tables.

    Orphaned rows are dropped, and requests are deduplicated by content.
    ``request_key_map`` maps each request's ``old_key`` to its ``new_key``. Returns the written tables.
    """
    require_output_outside_source(spark, source, output)
    rebuilt_df = rebuild_documents(read_stored(spark, source)).select(
        "request_key", "doc"
    )
    with (
        staged(with_document_key(rebuilt_df, POLICY), "documents") as documents,
        cached(
            row_lists(documents.dropDuplicates(["doc_key"]), POLICY)
        ) as row_lists_df,
    ):
        key_map = documents.select("request_key", "doc_key").toDF("old_key", "new_key")
        return write_tables(
            {**all_tables(row_lists_df, POLICY), REQUEST_KEY_MAP: key_map}, output
        )
