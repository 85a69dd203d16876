"""Watch a directory for XML files and load them into the tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docshred.jobs.append import insert_new, month_labels
from docshred.jobs.load_files import (
    REJECTED_DOCUMENTS,
    accepted_documents,
    rejected_documents,
    shred_or_reject,
)
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan
from docshred.sinks.parquet import write_table
from docshred.sources.xml_files import read_documents
from docshred.storage import Storage, join, escape_glob, require_output_outside_source
from docshred.streaming.runner import file_stream_reader, start
from docshred.workspace import cached

FILES_PER_BATCH = 100_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_xml_files(
    spark: SparkSession,
    input_dir: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    plan: ShredPlan = POLICY,
) -> StreamingQuery:
    """Shred each new file in ``input_dir`` as a full load would, regardless of size, encoding or compression.

    Rows are inserted by key, so neither a redelivered document nor a replayed batch creates duplicates.
    Invalid documents are written to one directory per batch under ``rejected_documents``.

    The policy tables are partitioned by request month, so a batch reads only the partitions it affects.
    Unpartitioned tables written by a full load remain unpartitioned.
    """
    require_output_outside_source(spark, input_dir, output)
    partition_by_month = plan == POLICY and not Storage(spark, output).count(
        join(output, plan.root.name), "part-*"
    )
    partition_cols = month_labels() if partition_by_month else {}

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        documents_df = read_documents(
            spark,
            [escape_glob(path) for (path,) in files_df.collect()],
            plan.layout.tag,
        )
        with cached(
            shred_or_reject(documents_df, plan, partition_cols), eager=False
        ) as results_df:
            write_table(
                rejected_documents(results_df),
                join(output, REJECTED_DOCUMENTS),
                f"batch={batch_id}",
            )
            insert_new(
                accepted_documents(results_df),
                output,
                f"stream batch {batch_id}",
                plan,
                list(partition_cols),
            )

    # Stream only the file paths, so the contents are read by the same code as in a full load.
    reader = (
        file_stream_reader(spark, files_per_batch or FILES_PER_BATCH)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    return start(
        reader.load(input_dir, recursiveFileLookup=True).select("path"),
        load_batch,
        output,
        interval,
    )
