"""Export the stored tables for downstream consumers, as one Parquet file per table and request month."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from docshred.functions.dates import month_label
from docshred.operators.relate import lookup_join, union_all
from docshred.plans.stored import REQUESTS, STORED_TABLES, StoredTable
from docshred.sinks.named_files import named_file_path, write_named_files
from docshred.sources.tables import read_stored
from docshred.storage import Storage, join, require_output_outside_source
from docshred.workspace import run_concurrently

MANIFEST = "_manifest.json"


class StaleExportError(RuntimeError):
    """A previous export left ``files`` that the new one would not overwrite, so readers would see stale rows."""

    def __init__(self, files: list[str]):
        preview = ", ".join(files[:10])
        super().__init__(
            f"remove {len(files)} outdated file(s) of the earlier export, or use a new folder: {preview}"
        )
        self.files = files


def _list_exported_files(storage: Storage, output: str) -> set[str]:
    """Return the files listed in the manifest that still exist. All other files are ignored."""
    manifest_path = join(output, MANIFEST)
    manifest_files = (
        json.loads(storage.read_text(manifest_path))
        if storage.exists(manifest_path)
        else []
    )
    return set(manifest_files) & set(
        storage.matching(output, named_file_path("*", "*"))
    )


def export_by_month(
    spark: SparkSession,
    source: str,
    output: str,
    retire: Callable[[str], None] | None = None,
) -> DataFrame:
    """Deduplicate each table and write exactly one file per month, as ``<yyyy-MM>/<table>.snappy.parquet``.

    Each row takes the month of its request, or ``unknown``. ``_manifest.json`` lists the files. Returns each file's
    path, row count, and minimum and maximum key.

    Files from a previous export are overwritten. Any that are not become stale and must be removed, but the library
    never deletes a previous run's output. Instead, once the new files are in place, it calls ``retire`` with each
    stale path to delete or archive it. Without ``retire``, stale files raise ``StaleExportError`` before any write.
    """
    require_output_outside_source(spark, source, output)
    tables = read_stored(spark, source)
    storage = Storage(spark, output)
    request_dates_df = (
        tables[REQUESTS.name].select("request_key", "request_dt").distinct()
    )

    def with_month(table: StoredTable, df: DataFrame) -> DataFrame:
        dated_df = (
            df
            if table is REQUESTS
            else lookup_join(df, request_dates_df, "request_key", "left")
        )
        return dated_df.select(
            *table.columns, month_label(col("request_dt")).alias("month")
        )

    def get_target_paths(table: StoredTable) -> set[str]:
        months = (
            with_month(table, tables[table.name]).select("month").distinct().collect()
        )
        return {named_file_path(month, table.name) for (month,) in months}

    def export_table(table: StoredTable) -> tuple[str, list[str]]:
        return table.name, write_named_files(
            with_month(table, tables[table.name].distinct()),
            output,
            table.name,
            "month",
        )

    prev_paths = _list_exported_files(storage, output)
    stale_paths = sorted(
        prev_paths
        and prev_paths.difference(
            *run_concurrently(spark, get_target_paths, STORED_TABLES)
        )
    )
    if stale_paths and not retire:
        raise StaleExportError([join(output, path) for path in stale_paths])
    paths_by_table = dict(run_concurrently(spark, export_table, STORED_TABLES))
    for path in stale_paths:
        retire(join(output, path))
    exported_paths = sorted(path for paths in paths_by_table.values() for path in paths)
    storage.publish_bytes(
        join(output, MANIFEST), json.dumps(exported_paths, indent=1).encode()
    )

    def read_keys_by_file(table: StoredTable) -> DataFrame:
        df = spark.read.schema(table.schema).parquet(
            *(join(output, path) for path in paths_by_table[table.name])
        )
        return df.select(
            col("_metadata.file_path").alias("file"), col(table.key).alias("key")
        )

    return (
        union_all(read_keys_by_file(table) for table in STORED_TABLES)
        .groupBy(substring_index("file", "/", -2).alias("file_path"))
        .agg(
            count("*").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
