"""Write a table as single Parquet files with fixed names, for consumers that cannot read a folder."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame

from docshred.sinks.parquet import WriteError
from docshred.storage import Storage, join

log = logging.getLogger(__name__)

SUFFIX = ".snappy.parquet"


def named_file_path(partition_value: str, name: str) -> str:
    return join(partition_value, name + SUFFIX)


def write_named_files(
    df: DataFrame, folder: str, name: str, partition_col: str
) -> list[str]:
    """Write ``<value>/<name>.snappy.parquet`` for each value of ``partition_col`` and return the relative paths.

    Each file is written by a single task, which streams the rows regardless of their number. It is written to a
    temporary path first and then atomically replaces any existing version.
    """
    storage = Storage(df.sparkSession, folder)
    published_paths = []
    target = named_file_path("*", name)
    try:
        with storage.scratch_folder(folder, "_writing") as staging_path:
            writer = (
                df.repartition(partition_col)
                .write.partitionBy(partition_col)
                .option("maxRecordsPerFile", 0)
            )
            writer.parquet(staging_path, mode="append", compression="snappy")
            for part_file in storage.matching(
                staging_path, f"{partition_col}=*/part-*"
            ):
                target = named_file_path(
                    unquote(part_file.split("/")[0].partition("=")[2]), name
                )
                storage.publish(join(staging_path, part_file), join(folder, target))
                published_paths.append(target)
    except Exception as error:
        log.error("could not write %s to %s", target, folder)
        raise WriteError(target, folder) from error
    log.info("saved %s as %d file(s) in %s", name, len(published_paths), folder)
    return published_paths
