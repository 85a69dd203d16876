"""Data retention: delete expired requests from the stored tables, cascading to their descendant rows."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from docshred.operators.relate import flag_members
from docshred.plans.stored import REQUESTS, STORED_TABLES, StoredTable
from docshred.sinks.parquet import count_rows, write_tables
from docshred.sources.tables import read_stored
from docshred.storage import require_output_outside_source
from docshred.workspace import cached, create_small_dataframe

_REPORT_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint, keys_after bigint"


def _flag_expired(
    df: DataFrame, table: StoredTable, flagged_dfs: Mapping[StoredTable, DataFrame]
) -> DataFrame:
    """Add an ``expired`` flag, true if the row references an expired request or its direct parent is expired."""
    df = df.withColumn("expired", lit(False))
    for ancestor in dict.fromkeys([REQUESTS, table.parent]):
        df = flag_members(
            df, flagged_dfs[ancestor].filter("expired"), ancestor.key, "inherited"
        )
        df = df.select(
            *table.columns, (col("expired") | col("inherited")).alias("expired")
        )
    return df


def purge_expired(
    spark: SparkSession, source: str, output: str, keep_from: date
) -> DataFrame:
    """Write the stored tables, excluding requests with an effective date before ``keep_from``.

    A missing effective date falls back to the request date; requests with neither are retained. Deletes also
    cascade from the direct parent, so a row with an incorrect request key is not left orphaned.
    Returns each table's before, deleted and after row counts, and its remaining distinct key count.
    """
    require_output_outside_source(spark, source, output)
    stored_dfs = read_stored(spark, source)
    is_expired = (coalesce("effective_dt", "request_dt") < keep_from).eqNullSafe(True)
    flagged_dfs = {
        REQUESTS: stored_dfs[REQUESTS.name].withColumn("expired", is_expired)
    }
    with ExitStack() as caches:
        for table in STORED_TABLES[1:]:
            df = _flag_expired(stored_dfs[table.name], table, flagged_dfs)
            flagged_dfs[table] = (
                caches.enter_context(cached(df, eager=False)) if table.children else df
            )
        # Counting the cached parent tables also materializes their caches for the writes.
        dfs_to_count = {
            table.name: flagged_dfs[table] if table.children else stored_dfs[table.name]
            for table in STORED_TABLES
        }
        counts_before = dict(count_rows(dfs_to_count).collect())
        write_tables(
            {
                t.path: df.filter(~col("expired")).select(t.columns)
                for t, df in flagged_dfs.items()
            },
            output,
        )

    written_dfs = read_stored(spark, output)
    key_counts = count_rows(
        {
            t.name: written_dfs[t.name].select(col(t.key).alias("key"))
            for t in STORED_TABLES
        },
        "key",
    )
    counts_after = {
        name: counts
        for name, *counts in key_counts.groupBy("table_name")
        .agg(F.sum("rows"), count("*"))
        .collect()
    }
    report = []
    for name in stored_dfs:
        rows_before, (rows_after, keys_after) = counts_before.get(
            name, 0
        ), counts_after.get(name, (0, 0))
        report.append(
            (name, rows_before, rows_before - rows_after, rows_after, keys_after)
        )
    return create_small_dataframe(spark, report, _REPORT_SCHEMA)
