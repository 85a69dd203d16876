"""Parse a column of XML strings into typed documents or arrays of elements."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from docshred.functions.arrays import evaluate_once
from docshred.functions.text import has_text
from docshred.functions.xml_parse import (
    CORRUPT_RECORD_FIELD,
    is_plain_xml,
    parse_as_arrays,
    to_layout,
)
from docshred.functions.xml_tree import list_elements, normalize_xml
from docshred.plans.layout import Element


@lru_cache(maxsize=16)
def _typed_document(layout: Element) -> Column:
    return to_layout(col("_lists"), layout)


def _parse_succeeded(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_FIELD].isNull()


def parse_documents(df: DataFrame, column: str, layout: Element) -> DataFrame:
    """Parse ``column`` with the layout's schema, adding the ``doc`` and ``fault`` columns.

    Exactly one of the two is null. ``fault`` is ``empty``, ``malformed`` or ``wrong_root``; invalid input
    never fails a task. Content outside the layout is ignored. Streaming DataFrames are supported.

    Typical documents are parsed entirely in the JVM. Only those with unusual markup, or that the JVM
    parser rejects, fall back to Python, which either confirms the error or normalizes the XML for a
    second attempt.
    """
    xml = col(column)
    first_attempt = col("_first_try")
    normalized = col("_rewritten")
    parsed = col("_lists")
    error_reason = (
        when(~has_text(xml), "empty")
        .when(normalized == "", "wrong_root")
        .otherwise("malformed")
    )
    result = struct(
        when(_parse_succeeded(parsed), _typed_document(layout)).alias("doc"),
        when(~_parse_succeeded(parsed), error_reason).alias("fault"),
    )
    final_attempt = when(_parse_succeeded(first_attempt), first_attempt).otherwise(
        parse_as_arrays(normalized, layout)
    )
    return (
        df.withColumn(
            "_first_try",
            evaluate_once(
                parse_as_arrays(when(is_plain_xml(xml, layout), xml), layout)
            ),
        )
        .withColumn(
            "_rewritten",
            normalize_xml(when(~_parse_succeeded(first_attempt), xml), layout.names),
        )
        .withColumn("_lists", evaluate_once(final_attempt))
        .select(*df.columns, inline(array(result)))
    )


def parse_elements(
    df: DataFrame,
    column: str,
    root_tag: str | None = None,
    path_depth: int | None = None,
) -> DataFrame:
    """Add ``elements``, keeping only the rows whose XML is well-formed and matches ``root_tag``, if given."""
    parsed_df = df.select(
        "*", evaluate_once(list_elements(column, path_depth)).alias("elements")
    )
    elements = col("elements")
    return parsed_df.filter(
        elements.isNotNull() if root_tag is None else elements[0]["tag"] == root_tag
    )
