"""Spark helpers shared by the corpus operators: document keys, temporary column names and Arrow UDF wrappers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from docshred.plans.naming import quoted

ROW_BATCH_SIZE = 256


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return col(quoted(name))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_col: str, *content_cols: str) -> Column:
    """Build a document key that is stable across shuffles: a struct of ``id`` and a content ``digest``.

    The key is never null and sorts by id, nulls first. Rows with a null or reused id therefore still join to their
    own results, and rows with the same id and content are treated as one document.
    """
    return struct(
        column(id_col).alias("id"), xxhash64(*map(column, content_cols)).alias("digest")
    )


def deduplicate_by_key(
    df: DataFrame, key: str, identical_cols: Iterable[str]
) -> DataFrame:
    """Keep one row per key, deduplicating within each task first.

    ``identical_cols`` are the columns known to be equal across duplicates. If the remaining columns differ, the row
    whose JSON serialization sorts first is kept.
    """
    # Keys read from Parquet are nullable in every field. Matching that type avoids an extra shuffle in joins to them.
    df = df.withColumn(key, col(key).cast(df.schema[key].dataType.simpleString()))
    rank_col = unused_column_name(df, "place")
    tiebreak_cols = [column(name) for name in df.columns if name not in identical_cols]
    window = Window.partitionBy(key).orderBy(to_json(struct(*tiebreak_cols)))
    return (
        df.withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )


def make_bytes_udf(
    func: Callable[[bytes], object], return_type: str, prefilter: str | None = None
) -> Callable[[Column], Column]:
    """Wrap a function of a text's UTF-8 bytes as an Arrow UDF. Null texts are treated as empty.

    ``prefilter`` is an RE2 pattern that must match somewhere in every relevant text. It is evaluated on whole Arrow
    batches, and non-matching texts get the result for the empty text without being processed in Python.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def scan_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        mask = (
            pc.match_substring_regex(texts, prefilter)
            if prefilter
            else texts.is_valid()
        )
        results = [func(b"")] * len(texts)
        for index in pc.indices_nonzero(mask).to_pylist():
            results[index] = func(texts[index].as_py())
        return pa.array(results, arrow_type)

    # Mark as nondeterministic, or the optimizer copies the call into every filter on its result and scans texts twice.
    udf = arrow_udf(scan_batch, spark_type).asNondeterministic()
    return lambda text: udf(text.cast("string"))


def make_text_udf(
    func: Callable[[str], object], return_type: str, prefilter: str | None = None
) -> Callable[[Column], Column]:
    """Like ``make_bytes_udf``, but for a function of the decoded text. Invalid UTF-8 is replaced with U+FFFD."""
    return make_bytes_udf(
        lambda data: func(data.decode(errors="replace")), return_type, prefilter
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, converting them to Python objects in small batches."""
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                yield from batch.slice(start, ROW_BATCH_SIZE).to_pylist()

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(iter_rows(batches)), ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(map_batches, schema)
