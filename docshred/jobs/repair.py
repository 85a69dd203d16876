"""Rewrite the stored tables to restore key uniqueness and referential integrity."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
)

from docshred.functions.keys import compact_json
from docshred.operators.relate import min_row_per_key, lookup_join, union_all
from docshred.plans.stored import STORED_TABLES, StoredTable
from docshred.reports.stored_audits import key_integrity
from docshred.sinks.parquet import write_tables
from docshred.sources.tables import read_stored
from docshred.storage import require_output_outside_source
from docshred.workspace import cached, create_small_dataframe

UNREACHABLE_ROWS = "unreachable_rows"


class IntegrityError(RuntimeError):
    """Raised when the written tables contain duplicate keys or dangling foreign keys."""


def _resolve_ancestor_keys(
    df: DataFrame, table: StoredTable, parent_df: DataFrame | None
) -> DataFrame:
    """Deduplicate by key, adding the row count as ``copies`` and ancestor keys as ``true_keys`` (null for orphans)."""
    deduplicated_df = min_row_per_key(df, [table.key], count("*").alias("copies"))
    if parent_df is None:
        return deduplicated_df.withColumn("true_keys", array().cast("array<string>"))
    join_key = table.parent.key
    return lookup_join(
        deduplicated_df,
        parent_df.select(
            join_key, array_append("true_keys", col(join_key)).alias("true_keys")
        ),
        join_key,
        "left",
    )


def _repair_foreign_keys(resolved_df: DataFrame, table: StoredTable) -> DataFrame:
    ancestor_keys = {
        name: col("true_keys")[level] for level, name in enumerate(table.ancestor_keys)
    }
    return (
        resolved_df.filter(col("true_keys").isNotNull())
        .withColumns(ancestor_keys)
        .select(table.columns)
    )


def _build_findings(resolved_df: DataFrame, table: StoredTable) -> DataFrame:
    return resolved_df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        compact_json(struct(*table.columns)).alias("row_json"),
        "copies",
        isnull("true_keys").alias("unreachable"),
        (col("true_keys") != array(*table.ancestor_keys)).alias("corrected"),
    )


def repair_tables(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and validate a repaired copy of the stored tables, returning dropped and corrected counts per table.

    Deduplication keeps the minimum row per key. From the root down, a row is retained only if its direct parent
    was, and it inherits that parent's ancestor keys. Orphaned rows are quarantined in ``unreachable_rows``.
    """
    require_output_outside_source(spark, source, output)
    stored_dfs = read_stored(spark, source)
    resolved_dfs = {}
    with ExitStack() as caches:
        for table in STORED_TABLES:
            df = _resolve_ancestor_keys(
                stored_dfs[table.name], table, resolved_dfs.get(table.parent)
            )
            resolved_dfs[table] = caches.enter_context(cached(df, eager=False))
        findings = union_all(
            _build_findings(df, table) for table, df in resolved_dfs.items()
        )
        counts_df = findings.groupBy("table_name").agg(
            F.sum("copies"),
            F.sum(col("copies") - 1),
            count_if("unreachable"),
            count_if("corrected"),
        )
        counts_by_table = {name: counts for name, *counts in counts_df.collect()}
        orphans_df = findings.filter("unreachable").select(
            "table_name", "row_key", "row_json"
        )
        write_tables(
            {UNREACHABLE_ROWS: orphans_df}
            | {t.path: _repair_foreign_keys(df, t) for t, df in resolved_dfs.items()},
            output,
        )

    audit = key_integrity(read_stored(spark, output)).collect()
    invalid_tables = sorted(
        row.table_name for row in audit if row.repeated_keys or row.dangling_rows
    )
    if invalid_tables:
        raise IntegrityError(
            f"repeated or dangling keys remain in {', '.join(invalid_tables)}"
        )
    return create_small_dataframe(
        spark,
        [
            (
                row.table_name,
                *counts_by_table.get(row.table_name, [0, 0, 0, 0]),
                row.row_count,
            )
            for row in audit
        ],
        "table_name string, rows_in bigint, surplus bigint, unreachable bigint, corrected bigint, rows_out bigint",
    )
