"""Joins and deduplication for tables with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, broadcast, col, lit, struct
from pyspark.sql.types import BinaryType, DataType, IntegralType

from docshred.plans.naming import quoted

# A million 40-character keys make a broadcast table of about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _recode_key(key: Column, data_type: DataType, back: bool = False) -> Column:
    """Losslessly encode a join key, or decode it to its original form if ``back`` is set."""
    if isinstance(data_type, IntegralType):
        return bitwise_not(key)
    if isinstance(data_type, BinaryType):
        return key.cast("binary" if back else "string")
    return key.cast("string").cast(data_type if back else "binary")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` on key columns of the same name.

    Spark broadcasts the lookup table if it is below the session's broadcast threshold. Otherwise adaptive
    query execution splits a hot key across tasks, but only if both sides are shuffled specifically for this
    join and no downstream step reuses that shuffle. Re-encoding the join keys guarantees both conditions.
    """
    schema = df.schema
    key_types = {
        key: schema[key].dataType for key in ([on] if isinstance(on, str) else on)
    }
    encoded_keys = {
        key: _recode_key(col(key), data_type) for key, data_type in key_types.items()
    }
    joined_df = df.withColumns(encoded_keys).join(
        lookup_df.withColumns(encoded_keys), list(key_types), how
    )
    decoded_keys = {
        key: _recode_key(col(key), data_type, back=True)
        for key, data_type in key_types.items()
    }
    lookup_cols = joined_df.columns[len(schema) :]
    return joined_df.withColumns(decoded_keys).selectExpr(
        *map(quoted, [*schema.names, *lookup_cols])
    )


def flag_members(
    df: DataFrame, members_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members_df``, which may contain duplicates."""
    member_keys_df = members_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, member_keys_df, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def drop_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: str, batch_row_count: int
) -> DataFrame:
    """Drop the batch rows whose key is already in ``existing_df``, which has unique keys and may be much larger.

    For batches of up to ``MAX_BROADCAST_KEYS`` rows, the batch keys and then the matched keys are broadcast
    to avoid shuffling ``existing_df``. Larger batches use a regular anti join.
    """
    if batch_row_count <= MAX_BROADCAST_KEYS:
        existing_df = broadcast(
            existing_df.select(key).join(
                broadcast(batch_df.select(key)), key, "left_semi"
            )
        )
    return batch_df.join(existing_df, key, "left_anti").select(
        *map(quoted, batch_df.columns)
    )


def filter_by_keys(
    df: DataFrame, include_df: DataFrame, exclude_df: DataFrame, key: str
) -> DataFrame:
    """Keep the rows whose key is in ``include_df``. All other keys must be in ``exclude_df``; stage both first.

    The smaller key set is joined. If it has at most ``MAX_BROADCAST_KEYS`` keys, it is broadcast to avoid shuffling ``df``.
    """
    key_count, how, keys_df = min(
        (include_df.count(), "left_semi", include_df),
        (exclude_df.count(), "left_anti", exclude_df),
    )
    return df.join(
        broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df, key, how
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the minimum row per key, comparing the non-key columns in order with nulls first.

    Uses an aggregation instead of a window, so each task shuffles only one row per key. ``extra_aggs``
    are additional aggregates computed over all rows of the key.
    """
    return _pick_row_per_key(df, keys, F.min, extra_aggs)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key. See ``min_row_per_key``."""
    return _pick_row_per_key(df, keys, F.max, extra_aggs)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )
