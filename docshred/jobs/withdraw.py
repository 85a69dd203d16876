"""Roll back a faulty delivery from loaded tables, keeping requests that also appear in other source files.

Only the output of a load with ``record_sources`` is required, not the XML. Each Parquet file containing a withdrawn row
is atomically replaced by a copy without that row, and other files are left untouched. The cost therefore scales with
the size of the withdrawal, and an interrupted run can simply be rerun. Concurrent writers are not supported.
"""

from __future__ import annotations

from io import BytesIO
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from docshred.jobs.load_files import DOCUMENT_SOURCES, WITHDRAWN_FILES
from docshred.operators.relate import flag_members, lookup_join, union_all
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan, Table
from docshred.sinks.parquet import write_table
from docshred.sources.tables import read_tables
from docshred.storage import Storage, join
from docshred.workspace import run_concurrently, stage, staged


def read_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct pairs of ``request_key`` and source ``file`` recorded by a load."""
    return (
        spark.read.parquet(join(folder, DOCUMENT_SOURCES))
        .select("request_key", "file")
        .dropna()
        .distinct()
    )


def _read_withdrawn_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string").parquet(join(folder, WITHDRAWN_FILES))


def _flag_withdrawn_sources(spark: SparkSession, folder: str) -> DataFrame:
    return flag_members(
        read_sources(spark, folder),
        _read_withdrawn_files(spark, folder),
        "file",
        "withdrawn",
    )


def _delete_rows(df: DataFrame, path: str, delete_keys: DataFrame, key: str) -> None:
    """Delete the rows matching ``delete_keys`` from the table at ``path``, rewriting only the affected files."""
    spark = df.sparkSession
    storage = Storage(df.sparkSession, path)
    with_file_name = df.withColumn("part", col("_metadata.file_name"))
    affected_files = (
        lookup_join(with_file_name, delete_keys, key, "left_semi")
        .select("part")
        .distinct()
        .collect()
    )
    if not affected_files:
        return
    old_df = spark.read.schema(df.schema).parquet(
        *(join(path, part) for (part,) in affected_files)
    )
    retained_df = lookup_join(
        old_df.withColumn("part", col("_metadata.file_name")),
        delete_keys,
        key,
        "left_anti",
    )
    with storage.scratch_folder(path, "_writing") as temp_dir:
        writer = (
            retained_df.repartition("part")
            .write.partitionBy("part")
            .option("maxRecordsPerFile", 0)
        )
        writer.parquet(temp_dir, mode="append", compression="snappy")
        rewritten = {
            unquote(file.split("/")[0]): file
            for file in storage.matching(temp_dir, "part=*/part-*")
        }
        pq.write_table(
            to_arrow_schema(df.schema).empty_table(), empty_parquet := BytesIO()
        )
        for (part,) in affected_files:
            if new_file := rewritten.get(f"part={part}"):
                storage.publish(join(temp_dir, new_file), join(path, part))
            else:
                storage.publish_bytes(join(path, part), empty_parquet.getvalue())


def withdraw_files(files: DataFrame, folder: str, plan: ShredPlan = POLICY) -> None:
    """Add each ``file`` to ``withdrawn_files`` and delete the requests whose source files are now all withdrawn.

    Rows are deleted from the root table first, so a reader that finds a request also finds all of its child rows.
    The operation is idempotent.
    """
    spark = files.sparkSession
    with staged(
        files.select("file")
        .distinct()
        .join(_read_withdrawn_files(spark, folder), "file", "left_anti"),
        "files",
    ) as new_files:
        if not new_files.isEmpty():
            write_table(new_files, folder, WITHDRAWN_FILES, "append")
    by_request = (
        _flag_withdrawn_sources(spark, folder)
        .groupBy("request_key")
        .agg(bool_and("withdrawn").alias("doomed"))
    )
    tables = read_tables(spark, folder, plan)
    with staged(
        by_request.where("doomed").select("request_key"), "doomed"
    ) as delete_keys:

        def delete_from_table(table: Table) -> None:
            key = table.key_columns[0]
            _delete_rows(
                tables[table.name], join(folder, table.name), delete_keys.toDF(key), key
            )

        delete_from_table(plan.root)
        run_concurrently(spark, delete_from_table, plan.tables[1:])


def withdraw_and_report(
    files: DataFrame, folder: str, arrivals: DataFrame, plan: ShredPlan = POLICY
) -> DataFrame:
    """Run ``withdraw_files`` and return a report with one row for each request ever loaded.

    Each row has the request's ``files`` and ``withdrawn_files`` counts, the remaining ``source_file`` with the earliest
    ``arrival`` in ``arrivals``, and its row count across all tables before and after the withdrawal.
    """
    spark = files.sparkSession

    def count_rows_by_request(count_col: str) -> DataFrame:
        tables = read_tables(spark, folder, plan)
        keys = union_all(
            tables[table.name].select(table.key_columns[0]).toDF("request_key")
            for table in plan.tables
        )
        return keys.groupBy("request_key").agg(count("*").alias(count_col))

    counts_before = stage(count_rows_by_request("rows_before"), "rows")
    withdraw_files(files, folder, plan)
    return (
        lookup_join(_flag_withdrawn_sources(spark, folder), arrivals, "file", "left")
        .groupBy("request_key")
        .agg(
            count("*").alias("files"),
            count_if("withdrawn").alias("withdrawn_files"),
            F.min(when(~col("withdrawn"), struct("arrival", "file")))["file"].alias(
                "source_file"
            ),
        )
        .join(counts_before, "request_key", "left")
        .join(count_rows_by_request("rows_after"), "request_key", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )
