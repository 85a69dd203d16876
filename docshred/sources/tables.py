"""Read the landed Parquet tables in a data folder using explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docshred.operators.shred import cell_names, table_schema
from docshred.plans.naming import quoted
from docshred.plans.policy import LAYOUT, POLICY, SHORT_NAMES
from docshred.plans.stored import STORED_TABLES, StoredTable
from docshred.plans.tables import ShredPlan, Table
from docshred.storage import Storage, join

MESSAGE_SCHEMA = "message_id bigint, sender_id bigint, sent_at timestamp, received_at timestamp, payload string"
UPLOAD_SCHEMA = "file_id bigint, file_name string, landed_at timestamp, content string"
REQUEST_SCHEMA = (
    StructType()
    .add("request_no", LongType())
    .add("received_at", TimestampType())
    .add("doc", LAYOUT.entry_type)
)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queue feed, with one XML payload per delivery. Redeliveries are exact duplicate rows."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        join(data_dir, "policy_messages.parquet")
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file feed, with one whole XML file per row."""
    return spark.read.schema(UPLOAD_SCHEMA).parquet(
        join(data_dir, "message_files.parquet")
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests that landed as nested structs, each with a unique ``request_no``."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        join(data_dir, "parsed_requests.parquet")
    )


def read_loaded_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested source requests for the load whose output ``read_loaded_rows`` returns."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        join(data_dir, "loaded_source.parquet")
    )


def read_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dump of a load's eight tables: output ``table_name``, ``row_key`` and ``cells`` as strings.

    The dump stores the cells of all tables in one struct. Rows from unknown tables keep their name and get null cells.
    """
    name, cells = col("table_name"), lit(None)
    for short_name, table in SHORT_NAMES.items():
        in_table = col("table_name") == short_name
        table_cells = array(
            *(col("cells")[cell].cast("string") for cell in cell_names(POLICY, table))
        )
        name = when(in_table, table.name).otherwise(name)
        cells = when(in_table, table_cells).otherwise(cells)
    dump = spark.read.parquet(join(data_dir, "loaded_rows.parquet"))
    return dump.select(
        name.alias("table_name"), col("pk").alias("row_key"), cells.alias("cells")
    )


def to_stored_schema(
    df: DataFrame, table: StoredTable, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Reorder and rename a policy table's columns to match its stored schema, followed by ``extra_cols``."""
    *ancestor_keys, primary_key = table.source.key_columns
    value_cols = [name for name in df.columns if name not in table.source.key_columns]
    return df.select(primary_key, *ancestor_keys, *value_cols).toDF(
        *table.columns, *extra_cols
    )


def read_stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the eight stored tables written by the legacy loader or a maintenance job, keyed by name.

    A load's output folder is mapped to the same names, so every view, audit and job supports both layouts.
    """
    if Storage(spark, folder).exists(join(folder, POLICY.root.name)):
        loaded = read_tables(spark, folder)
        return {
            table.name: to_stored_schema(loaded[table.source.name], table)
            for table in STORED_TABLES
        }
    return {
        table.name: spark.read.schema(table.schema).parquet(join(folder, table.path))
        for table in STORED_TABLES
    }


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, only: Iterable[str] | None
) -> DataFrame:
    """Read the partition folders in ``only``, skipping missing ones, or the whole table if ``only`` is None."""
    requested_paths = (
        [path] if only is None else [join(path, partition) for partition in only]
    )
    existing_paths = list(filter(Storage(spark, path).exists, requested_paths))
    reader = spark.read.schema(schema).options(
        **{"basePath": path} if existing_paths else {}
    )
    return reader.parquet(*existing_paths).select(*map(quoted, schema.names))


def read_table(
    spark: SparkSession,
    folder: str,
    plan: ShredPlan,
    table: Table,
    partition_by: Sequence[str] = (),
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Read one of the plan's output tables with the given partition columns. The result is empty if not yet written.

    ``only`` selects the partition folders to read. Other partitions are pruned without being listed.
    """
    partition_fields = [StructField(name, StringType()) for name in partition_by]
    schema = StructType([*table_schema(plan, table), *partition_fields])
    path = join(folder, table.name)
    return read_partitions(spark, path, schema, only)


def read_tables(
    spark: SparkSession,
    folder: str,
    plan: ShredPlan = POLICY,
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Read all of the plan's tables, keyed by output name; see ``read_table``."""
    return {
        table.name: read_table(spark, folder, plan, table, partition_by)
        for table in plan.tables
    }
