"""Load the dynamic tables incrementally with schema evolution: skip existing documents and add columns for new tags.

Each batch writes its own partition in every table and is committed only once the ledger records it. New columns
therefore never require rewriting files, readers never see a partial batch, and a failed batch can simply be rerun.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    map_from_entries,
    sha1,
    to_json,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from docshred.jobs.append import iter_quarterly_batches
from docshred.jobs.load_dynamic import collect_sections, section
from docshred.operators import path_shred
from docshred.operators.path_shred import REJECTED_MESSAGES, SOURCE, CellColumn
from docshred.operators.relate import filter_by_keys, union_all, drop_existing_keys
from docshred.plans.limits import MAX_PATHS, check_plan_limit
from docshred.plans.policy import POLICY
from docshred.plans.tables import Table
from docshred.session import small_tasks
from docshred.sinks.parquet import write_table
from docshred.storage import Storage, join
from docshred.workspace import run_concurrently, staged

LEDGER = "_ledger.json"
BATCH = "batch_number"


def _read_ledger(spark: SparkSession, base_dir: str) -> dict:
    """Read the ledger: the committed ``batches`` in order and, per table, the ``columns`` keyed by source cell name."""
    storage = Storage(spark, base_dir)
    path = join(base_dir, LEDGER)
    if storage.exists(path):
        return json.loads(storage.read_text(path))
    return {"batches": [], "columns": {table.name: {} for table in POLICY.tables}}


def _read_batches(
    spark: SparkSession, path: str, schema: StructType, ledger: dict
) -> DataFrame:
    batch_dirs = [
        join(path, f"{BATCH}={number}") for number in range(len(ledger["batches"]))
    ]
    reader = spark.read.schema(StructType([*schema, StructField(BATCH, IntegerType())]))
    return (
        reader.option("basePath", path).parquet(*batch_dirs)
        if batch_dirs
        else reader.parquet()
    )


def _read_table(
    spark: SparkSession, base_dir: str, table: Table, ledger: dict
) -> DataFrame:
    keys = ", ".join(f"{name} string" for name in table.key_columns)
    schema = StructType.fromDDL(
        f"{keys}, message_id bigint, ordinal int, parent_ordinal int"
    )
    for source, name in ledger["columns"][table.name].items():
        schema.add(name, StringType(), metadata={SOURCE: source})
    return _read_batches(spark, join(base_dir, table.name), schema, ledger)


def read_evolved(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Read the eight tables with the merged schema of all batches. Columns missing from a batch are null."""
    ledger = _read_ledger(spark, base_dir)
    return {
        table.name: _read_table(spark, base_dir, table, ledger)
        for table in POLICY.tables
    }


def _filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    return drop_existing_keys(df, existing_df, key, df.count())


def append_dynamic(messages: DataFrame, output: str, batch: str) -> None:
    """Append documents with new content, and quarantine unparseable messages that were not already rejected.

    Duplicates within the batch are resolved to the earliest arrival. A batch with no new data writes nothing.
    """
    spark, root = messages.sparkSession, POLICY.root
    ledger = _read_ledger(spark, output)
    request_key = col("keys")[0].alias(root.primary_key)
    with small_tasks(spark), collect_sections(messages, by_content=True) as shredded_df:
        batch_keys_df = shredded_df.filter(col("table") == section(root).number).select(
            request_key
        )
        rejected_df = path_shred.rejected_messages(shredded_df)
        prev_rejected_df = _read_batches(
            spark, join(output, REJECTED_MESSAGES), rejected_df.schema, ledger
        )
        digest = sha1(concat_ws("/", "message_id", "payload")).alias("digest")
        new_rejected_df = _filter_new_rows(
            rejected_df.select("*", digest), prev_rejected_df.select(digest), "digest"
        )
        tables = {REJECTED_MESSAGES: new_rejected_df.drop("digest")}
        with (
            staged(
                _filter_new_rows(
                    batch_keys_df,
                    _read_table(spark, output, root, ledger),
                    root.primary_key,
                ),
                "new",
            ) as new_keys_df,
            staged(
                batch_keys_df.join(new_keys_df, root.primary_key, "left_anti"), "known"
            ) as existing_keys_df,
        ):
            if new_keys_df.isEmpty() and tables[REJECTED_MESSAGES].isEmpty():
                return
            new_df = filter_by_keys(
                shredded_df.select("*", request_key),
                new_keys_df,
                existing_keys_df,
                root.primary_key,
            )
            cell_names = path_shred.collect_cell_names(shredded_df)
            for table in map(section, POLICY.tables):
                column_names = ledger["columns"][table.name]
                new_columns = {
                    source: source
                    for source in cell_names[table.number]
                    if source not in column_names
                }
                column_names |= table.name_columns(
                    new_columns, taken=[BATCH, *column_names.values()]
                )
                columns = [
                    CellColumn(source, column_names[source])
                    for source in cell_names[table.number]
                ]
                tables[table.name] = path_shred.pivot_table(new_df, table, columns)
            check_plan_limit(
                sum(map(len, ledger["columns"].values())),
                MAX_PATHS,
                "different columns",
            )
            batch_dir = f"{BATCH}={len(ledger['batches'])}"
            run_concurrently(
                spark,
                lambda name: write_table(tables[name], output, join(name, batch_dir)),
                tables,
            )
    ledger["batches"].append(batch)
    Storage(spark, output).publish_bytes(
        join(output, LEDGER), json.dumps(ledger, indent=1).encode()
    )


def evolve_by_quarter(messages: DataFrame, output: str) -> DataFrame:
    """Append messages in one batch per UTC quarter of ``received_at``, oldest first, and return all tables' rows.

    Each row has its ``section``, keys, ``ordinal`` and ``batch_start``, plus its non-null cells as ``cells_json``.
    """
    spark = messages.sparkSession
    with small_tasks(spark):
        for start, batch_df in iter_quarterly_batches(messages):
            append_dynamic(batch_df, output, start.isoformat())
    batch_starts = lit(_read_ledger(spark, output)["batches"]).try_cast("array<date>")
    tables = read_evolved(spark, output)

    def to_common_schema(table: Table) -> DataFrame:
        df = tables[table.name]
        non_null_cells = F.filter(
            path_shred.unpivot_cells(df), lambda cell: cell["value"].isNotNull()
        )
        return df.select(
            lit(table.tag).alias("section"),
            col(table.primary_key).alias("pk"),
            (
                col(table.parent.foreign_key)
                if table.parent
                else lit(None).cast("string")
            ).alias("parent_key"),
            col(table.key_columns[0]).alias("request_key"),
            "ordinal",
            get(batch_starts, BATCH).alias("batch_start"),
            to_json(map_from_entries(non_null_cells)).alias("cells_json"),
        )

    return union_all(map(to_common_schema, POLICY.tables))
