"""Explode array columns into one row per element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from docshred.functions.requests import name_list


def unnest(df: DataFrame, array_col: Column | str, name: str) -> DataFrame:
    """Explode the non-null array elements into column ``name``, with their positions in ``<name>_pos``."""
    return df.select("*", posexplode(array_col).alias(f"{name}_pos", name)).filter(
        col(name).isNotNull()
    )


def explode_producers(requests_df: DataFrame) -> DataFrame:
    """Explode requests into one row per Producer, adding ``producer`` and ``producer_pos``."""
    return unnest(requests_df, "doc.Producer", "producer")


def explode_names(producers_df: DataFrame) -> DataFrame:
    """Explode the output of ``explode_producers`` into one row per NameInfo, adding ``name`` and ``name_pos``."""
    return unnest(producers_df, name_list(col("producer")), "name")
