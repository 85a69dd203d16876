"""Upsert new and updated requests into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from docshred.functions.text import trim_to_null
from docshred.operators.balance import (
    FLAT_EXPANSION_FACTOR,
    NESTED_EXPANSION_FACTOR,
    estimate_shuffle_partitions,
)
from docshred.operators.relate import lookup_join, union_all
from docshred.operators.shred import with_document_key, row_lists, table_rows
from docshred.plans.policy import POLICY
from docshred.plans.stored import REQUESTS, STORED_TABLES, StoredTable
from docshred.session import small_tasks
from docshred.sinks.parquet import write_tables
from docshred.sources.tables import to_stored_schema, read_stored
from docshred.storage import require_output_outside_source
from docshred.workspace import cached, stage

INSERTED_ROWS = "inserted_rows"

_ROW_KEY_COLUMNS = ["table_name", "row_key", "request_key"]


def _select_keys(df: DataFrame, table: StoredTable, *extra_columns: str) -> DataFrame:
    return df.select(lit(table.name), table.key, "request_key", *extra_columns).toDF(
        *_ROW_KEY_COLUMNS, *extra_columns
    )


def _get_latest_versions(requests: DataFrame) -> DataFrame:
    return (
        requests.withColumn("requ_id", trim_to_null("doc.RequId"))
        .filter(col("requ_id").isNotNull())
        .groupBy("requ_id")
        .agg(max_by("doc", struct("received_at", "request_no")).alias("doc"))
    )


def upsert_requests(requests: DataFrame, source: str, output: str) -> DataFrame:
    """Merge the latest version of each request into the stored tables from ``source`` and write them to ``output``.

    A stored request with the same RequId, and every row that references its key, is replaced by the new
    version's rows. All other rows are unchanged, so the upsert is idempotent.

    Returns the keys of the merged tables, each with its ``origin``: ``kept``, ``replaced`` or ``new``.
    The keys of the inserted rows are also written to ``inserted_rows``.
    """
    spark = requests.sparkSession
    require_output_outside_source(spark, source, output)
    stored_dfs = read_stored(spark, source)
    stored_ids = (
        stored_dfs[REQUESTS.name]
        .select("request_key", trim_to_null("requ_id").alias("requ_id"))
        .distinct()
    )
    latest_df = _get_latest_versions(requests)
    outdated_df = lookup_join(
        stored_ids, latest_df.select("requ_id"), "requ_id", "left_semi"
    )
    replaced_ids = outdated_df.select(
        "requ_id", lit("replaced").alias("origin")
    ).distinct()
    # Join the origin before exploding documents into rows, so the rows are cached once and never shuffled.
    documents = latest_df.join(replaced_ids, "requ_id", "left").fillna(
        "new", ["origin"]
    )
    incoming_df = row_lists(with_document_key(documents, POLICY), POLICY, "origin")

    def build_inserts(table: StoredTable, *extra_columns: str) -> DataFrame:
        return to_stored_schema(
            table_rows(incoming_df, table.source, extra_columns), table, extra_columns
        )

    def merge_table(table: StoredTable) -> DataFrame:
        return lookup_join(
            stored_dfs[table.name], outdated_df, "request_key", "left_anti"
        ).unionByName(build_inserts(table))

    num_partitions = max(
        estimate_shuffle_partitions(requests, NESTED_EXPANSION_FACTOR),
        *(
            estimate_shuffle_partitions(df, FLAT_EXPANSION_FACTOR)
            for df in stored_dfs.values()
        ),
    )
    with small_tasks(spark, num_partitions), cached(outdated_df, eager=False), cached(
        incoming_df
    ):
        inserted_keys = union_all(
            _select_keys(build_inserts(table, "origin"), table, "origin")
            for table in STORED_TABLES
        )
        written_dfs = write_tables(
            {INSERTED_ROWS: inserted_keys}
            | {table.path: merge_table(table) for table in STORED_TABLES},
            output,
        )

    # Each row is inserted only once, so any additional row with the same keys existed before the upsert.
    merged_keys = union_all(
        _select_keys(written_dfs[table.path], table) for table in STORED_TABLES
    )
    key_counts = (
        merged_keys.groupBy(_ROW_KEY_COLUMNS)
        .count()
        .join(written_dfs[INSERTED_ROWS], _ROW_KEY_COLUMNS, "left")
    )
    is_preexisting = isnull("origin") | (col("count") > 1)
    origins = explode(array_compact(array("origin", when(is_preexisting, "kept"))))
    with small_tasks(
        spark,
        estimate_shuffle_partitions(merged_keys, FLAT_EXPANSION_FACTOR)
        + estimate_shuffle_partitions(
            written_dfs[INSERTED_ROWS], FLAT_EXPANSION_FACTOR
        ),
    ):
        return stage(
            key_counts.select(*_ROW_KEY_COLUMNS, origins.alias("origin")),
            "origins",
            dense=True,
        )
