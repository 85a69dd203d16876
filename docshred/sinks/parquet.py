"""Write tables as Snappy-compressed Parquet folders."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from docshred.operators.relate import union_all
from docshred.storage import join
from docshred.workspace import run_concurrently

log = logging.getLogger(__name__)


class WriteError(RuntimeError):
    """Raised when a table or file cannot be written. ``name`` identifies it, and the original exception is chained."""

    def __init__(self, name: str, path: str):
        super().__init__(f"could not write {name} to {path}")
        self.name = name


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``rows`` to ``folder/name``. The number of files grows with the DataFrame's partition count."""
    path = join(folder, name)
    # With the default attempt ID of 0, an append would also commit task files left behind by a killed run.
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    try:
        writer.parquet(
            path,
            mode=mode,
            partitionBy=list(partition_by) or None,
            compression="snappy",
        )
    except Exception as error:
        log.error("could not write %s to %s", name, path)
        raise WriteError(name, path) from error
    log.info("saved %s to %s", name, path)


def read_written_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Read back the table at ``folder/name`` using the schema of ``rows``."""
    return rows.sparkSession.read.schema(rows.schema).parquet(join(folder, name))


def write_concurrently(
    spark: SparkSession,
    tables: Iterable[tuple[str, DataFrame]],
    folder: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Write named tables concurrently, overwriting by default, and return DataFrames that read them back.

    Each write starts as soon as its table is yielded, so a generator can plan the next table in the meantime.
    """

    def write_and_read_back(table: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = table
        write_table(df, folder, name, mode, partition_by)
        return name, read_written_table(df, folder, name)

    return dict(run_concurrently(spark, write_and_read_back, tables))


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write a non-empty mapping of already planned tables with ``write_concurrently``."""
    return write_concurrently(
        next(iter(tables.values())).sparkSession, tables.items(), folder
    )


def count_rows(tables: Mapping[str, DataFrame], *group_cols: str) -> DataFrame:
    """Count ``rows`` per ``table_name`` and ``group_cols`` in one job. Parquet counts come from the file footers."""
    combined = union_all(
        df.select(lit(name).alias("table_name"), *group_cols)
        for name, df in tables.items()
    )
    return combined.groupBy("table_name", *group_cols).agg(count("*").alias("rows"))
