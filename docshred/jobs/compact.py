"""Compact the small files produced by repeated appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan
from docshred.sinks.parquet import count_rows, write_concurrently
from docshred.sources.tables import read_tables
from docshred.storage import require_output_outside_source
from docshred.workspace import create_small_dataframe

_REPORT_SCHEMA = "table_name string, files_before bigint, rows_before bigint, files_after bigint, rows_after bigint"


def _count_files_and_rows(
    tables: Mapping[str, DataFrame],
) -> dict[str, tuple[int, int]]:
    rows_per_file_df = count_rows(
        {name: df.select("_metadata.file_path") for name, df in tables.items()},
        "file_path",
    )
    totals = (
        rows_per_file_df.groupBy("table_name").agg(count("*"), F.sum("rows")).collect()
    )
    return dict.fromkeys(tables, (0, 0)) | {
        name: (file_count, row_count) for name, file_count, row_count in totals
    }


def compact_tables(
    spark: SparkSession,
    source: str,
    output: str,
    partition_by: Sequence[str] = (),
    plan: ShredPlan = POLICY,
) -> DataFrame:
    """Compact the plan's tables into a new directory and return each table's file and row counts before and after.

    Adaptive query execution sizes the files by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, so a small
    partition gets one file and a skewed one gets many. Stop the writer first, and point it at ``output`` afterwards.
    """
    require_output_outside_source(spark, source, output)
    source_tables = read_tables(spark, source, plan, partition_by)
    rebalanced_tables = (
        (name, df.hint("rebalance", *partition_by))
        for name, df in source_tables.items()
    )
    compacted_tables = write_concurrently(
        spark, rebalanced_tables, output, "errorifexists", partition_by
    )

    before = _count_files_and_rows(source_tables)
    after = _count_files_and_rows(compacted_tables)
    return create_small_dataframe(
        spark,
        [(name, *before[name], *after[name]) for name in source_tables],
        _REPORT_SCHEMA,
    )
