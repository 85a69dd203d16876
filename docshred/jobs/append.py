"""Append batches to existing tables, inserting only rows with new keys. Concurrent writers are not supported."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, size, struct, trunc, when

from docshred.functions.dates import month_label, utc_day
from docshred.operators.balance import ensure_min_partitions
from docshred.operators.relate import drop_existing_keys
from docshred.operators.shred import (
    distinct_documents,
    list_column,
    row_lists,
    table_rows,
)
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan, Table
from docshred.sinks.parquet import count_rows, write_table
from docshred.sources.tables import read_table, read_tables
from docshred.storage import Storage, join
from docshred.workspace import (
    cached,
    run_concurrently,
    create_small_dataframe,
    stage,
    staged,
)

UNFINISHED_BATCHES = "_unfinished_batches.json"
MONTH = "request_month"

_QUARTER_REPORT_SCHEMA = "batch_start date, table_name string, offered bigint, inserted bigint, total_rows bigint"


def _read_unfinished_batches(storage: Storage, output: str) -> set[str]:
    """Return the batches that started writing but never finished. A corrupt journal counts as one such batch."""
    journal_path = join(output, UNFINISHED_BATCHES)
    if not storage.exists(journal_path):
        return set()
    try:
        return set(json.loads(storage.read_text(journal_path)))
    except ValueError:
        return {"unknown"}


@contextmanager
def _journal_batch(storage: Storage, output: str, batch: str) -> Iterator[None]:
    """Mark a batch as unfinished in the journal until the block exits successfully."""
    journal_path = join(output, UNFINISHED_BATCHES)
    other_batches = _read_unfinished_batches(storage, output) - {batch}
    storage.write_text(journal_path, json.dumps(sorted(other_batches | {batch})))
    yield
    storage.write_text(journal_path, json.dumps(sorted(other_batches)))


def _get_row_counts_and_partitions(
    row_lists_df: DataFrame, plan: ShredPlan, partition_by: Sequence[str]
) -> tuple[dict[str, int], list[str] | None]:
    """Return a batch's row count per table and the partition directories it affects (None if unpartitioned)."""
    count_exprs = (
        F.sum(size(list_column(table))).alias(table.name) for table in plan.tables
    )
    partition_counts = row_lists_df.groupBy(*partition_by).agg(*count_exprs).collect()
    partition_dirs = [
        "/".join(f"{name}={row[name]}" for name in partition_by)
        for row in partition_counts
    ]
    row_counts = {
        table.name: sum(row[table.name] or 0 for row in partition_counts)
        for table in plan.tables
    }
    return row_counts, partition_dirs if partition_by else None


def month_labels() -> dict[str, Column]:
    """Return the partition column for month-partitioned tables, derived from ``doc``."""
    return {MONTH: month_label(col("doc.TransactionRequestDt._VALUE"))}


def insert_new(
    row_lists_df: DataFrame,
    output: str,
    batch: str,
    plan: ShredPlan = POLICY,
    partition_by: Sequence[str] = (),
) -> dict[str, int]:
    """Insert rows from deduplicated documents (``doc_key`` and ``row_lists``), skipping keys that already exist.

    The ``partition_by`` columns must be plain labels derived from document content. Duplicates then fall in the
    same partition, so only the partitions affected by the batch are read.

    Child keys are derived from the document key, so checking the root table is normally enough for all tables.
    That does not hold after a batch has written only some of its tables. A journal records such batches, and
    until each has been rerun under the same name, every table is checked against its own keys.
    The root table is written last, so a reader that sees a document also sees all its rows.

    Cache ``row_lists_df``, as it is read several times. Returns the input row count per table.
    """
    spark = row_lists_df.sparkSession
    storage, (input_counts, partitions) = Storage(
        spark, output
    ), _get_row_counts_and_partitions(row_lists_df, plan, partition_by)
    existing_tables = [
        table for table in plan.tables if storage.exists(join(output, table.name))
    ]
    tables_in_sync = len(existing_tables) == len(
        plan.tables
    ) and not _read_unfinished_batches(storage, output)

    new_df = row_lists_df
    if tables_in_sync:
        loaded_keys_df = (
            read_table(spark, output, plan, plan.root, only=partitions)
            .select(plan.root.primary_key)
            .toDF("doc_key")
        )
        new_df = drop_existing_keys(
            new_df, loaded_keys_df, "doc_key", input_counts[plan.root.name]
        )
    if partition_by:
        new_df = new_df.hint("rebalance", *partition_by)

    def append_table(table: Table) -> None:
        df = table_rows(new_df, table, partition_by)
        if table in existing_tables and not tables_in_sync:
            existing_df = read_table(spark, output, plan, table, only=partitions)
            df = drop_existing_keys(
                df, existing_df, table.primary_key, input_counts[table.name]
            )
        write_table(df, output, table.name, "append", partition_by)

    with ExitStack() as stack:
        if new_df is not row_lists_df:
            new_document_count = stack.enter_context(
                cached(new_df, eager=False)
            ).count()
            if tables_in_sync and not new_document_count:
                return input_counts
        stack.enter_context(_journal_batch(storage, output, batch))
        run_concurrently(spark, append_table, plan.tables[1:])
        append_table(plan.root)
    return input_counts


def append_requests(
    requests: DataFrame, output: str, batch: str, by_month: bool = False
) -> dict[str, int]:
    """Insert a batch of nested requests into the eight tables; see ``insert_new``.

    With ``by_month``, each table is partitioned by request month. Writes are append-only, so partitions
    with no new requests are unchanged.
    """
    partition_cols = month_labels() if by_month else {}
    row_lists_df = row_lists(
        distinct_documents(requests, POLICY).withColumns(partition_cols),
        POLICY,
        "doc_key",
        *partition_cols,
    )
    with cached(row_lists_df, eager=False):
        return insert_new(row_lists_df, output, batch, POLICY, list(partition_cols))


def iter_quarterly_batches(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and rows of each UTC quarter of ``received_at``, oldest first. The source is read once."""
    quarter = trunc(utc_day("received_at"), "quarter")
    with staged(
        ensure_min_partitions(df).withColumn("quarter", quarter),
        "quarters",
        partition_by="quarter",
        dense=True,
    ) as staged_df:
        for (start,) in sorted(staged_df.select("quarter").distinct().collect()):
            yield start, staged_df.filter(col("quarter") == start).drop("quarter")


def load_by_quarter(requests: DataFrame, output: str) -> DataFrame:
    """Append requests in one batch per UTC quarter of ``received_at``, oldest first.

    Returns row counts per batch and table: ``offered`` (input), ``inserted`` and ``total_rows`` after the batch.
    """
    spark = requests.sparkSession
    totals = dict(count_rows(read_tables(spark, output)).collect())
    report = []
    for start, batch_df in iter_quarterly_batches(requests):
        input_counts = append_requests(batch_df, output, f"quarter from {start}")
        prev_totals = totals
        totals = dict(count_rows(read_tables(spark, output)).collect())
        for name, count in input_counts.items():
            report.append(
                (
                    start,
                    name,
                    count,
                    totals.get(name, 0) - prev_totals.get(name, 0),
                    totals.get(name, 0),
                )
            )
    return create_small_dataframe(spark, report, _QUARTER_REPORT_SCHEMA)


def append_late_requests(requests: DataFrame, output: str, batch: str) -> DataFrame:
    """Append requests to month-partitioned tables and return before and after row counts per table and month."""
    spark = requests.sparkSession

    def count_rows_by_month(after_load: bool) -> DataFrame:
        return count_rows(
            read_tables(spark, output, partition_by=[MONTH]), MONTH
        ).withColumn("loaded", lit(after_load))

    def sum_rows(table: Table, after_load: bool) -> Column:
        condition = (col("table_name") == table.name) & (col("loaded") == after_load)
        return F.sum(when(condition, col("rows")).otherwise(0))

    def build_counts_struct(table: Table) -> Column:
        counts = [
            sum_rows(table, False).alias("rows_before"),
            sum_rows(table, True).alias("rows_after"),
        ]
        return struct(lit(table.name).alias("table_name"), *counts)

    # Spark treats two scans of the same directory as identical, so materialize the counts before appending.
    counts_before_df = stage(count_rows_by_month(False), "months")
    append_requests(requests, output, batch, by_month=True)
    return (
        counts_before_df.unionByName(count_rows_by_month(True))
        .groupBy(MONTH)
        .agg(
            array(*(build_counts_struct(table) for table in POLICY.tables)).alias(
                "changes"
            ),
            (sum_rows(POLICY.root, True) > sum_rows(POLICY.root, False)).alias(
                "touched"
            ),
        )
        .select(MONTH, inline("changes"), "touched")
        .select("table_name", MONTH, "rows_before", "rows_after", "touched")
    )
