"""Skew-resistant ``lag`` over the rows of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit, spark_partition_id, struct

from docshred.operators.relate import max_row_per_key
from docshred.workspace import stage


def with_previous(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return ``key``, ``order_cols`` and a ``previous`` struct with the ``order_cols`` of the key's preceding row.

    ``order_cols`` must be unique within a key. A plain window would send a hot key to a single task.
    Instead, the rows are range-partitioned evenly, and the last row of each partition is copied into
    the next as the predecessor of its first row.
    """
    columns = [key, *order_cols]
    # Range boundaries are sampled, so stage the result to keep them stable. Each boundary is an actual row,
    # so no partition between two others is empty.
    partitioned_df = df.select(columns).repartitionByRange(*columns)
    staged_df = stage(
        partitioned_df.withColumn("range", spark_partition_id()), "ranges"
    )
    boundary_df = max_row_per_key(staged_df, ["range"]).withColumns(
        {"range": col("range") + 1, "lent": lit(True)}
    )
    return (
        staged_df.withColumn("lent", lit(False))
        .unionByName(boundary_df)
        .withColumn(
            "previous",
            lag(struct(*order_cols)).over(
                Window.partitionBy("range", key).orderBy(*order_cols)
            ),
        )
        .filter(~col("lent"))
        .select(*columns, "previous")
    )
