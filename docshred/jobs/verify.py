"""Reconcile loaded tables against their source, row by row, and report the mismatches.

Both sides are normalized to a *listing*: ``table_name``, ``row_key`` and ``cells``, the row's other values as strings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    lower,
    ltrim,
    map_from_arrays,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from docshred.functions.text import trim_whitespace
from docshred.operators.balance import (
    FLAT_EXPANSION_FACTOR,
    estimate_shuffle_partitions,
)
from docshred.operators.relate import lookup_join, union_all
from docshred.operators.shred import (
    cell_names,
    distinct_documents,
    list_column,
    row_lists,
)
from docshred.plans.naming import quoted
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan, Table
from docshred.session import small_tasks
from docshred.sources.tables import read_tables
from docshred.workspace import create_small_dataframe, stage

MISMATCH_COLUMNS = ("missing_keys", "unexpected_keys", "repeated_keys", "altered_keys")

_KEY_COLUMNS = ("table_name", "row_key")
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _listing_columns(table: Table, key: Column, cells: list[Column]) -> list[Column]:
    string_cells = array(*(cell.cast("string") for cell in cells)).cast("array<string>")
    return [
        lit(table.name).alias("table_name"),
        key.alias("row_key"),
        string_cells.alias("cells"),
    ]


def build_written_listing(
    tables: Mapping[str, DataFrame], plan: ShredPlan = POLICY
) -> DataFrame:
    """Build the listing of a plan's written ``tables``, which are keyed by saved table name."""

    def build_table_listing(table: Table) -> DataFrame:
        key, *cells = (
            col(quoted(name)) for name in [table.primary_key, *cell_names(plan, table)]
        )
        return tables[table.name].select(_listing_columns(table, key, cells))

    return union_all(map(build_table_listing, plan.tables))


def build_expected_listing(documents: DataFrame, plan: ShredPlan = POLICY) -> DataFrame:
    """Build the expected listing from the ``doc`` column of ``documents`` in a single pass."""

    def build_table_listing(table: Table) -> Column:
        def to_listing_row(row: Column) -> Column:
            cells = [
                (row if name in table.key_columns else row["values"])[name]
                for name in cell_names(plan, table)
            ]
            return struct(*_listing_columns(table, row[table.primary_key], cells))

        return transform(list_column(table), to_listing_row)

    return row_lists(distinct_documents(documents, plan), plan).select(
        inline(concat(*map(build_table_listing, plan.tables)))
    )


def _tallies(expected: DataFrame, written: DataFrame) -> DataFrame:
    """Count the ``expected`` and ``written`` rows per key, and flag whether any written row is ``altered``.

    Only keys and row hashes are shuffled, and the two sides are compared in one aggregation instead of a join.
    """
    combined_df = expected.withColumn("due", lit(True)).unionByName(
        written.withColumn("due", lit(False))
    )
    row_hash = xxhash64(to_json("cells"))
    is_expected = col("due")
    is_altered = bool_or(is_expected) & (F.min(row_hash) != F.max(row_hash))
    counts = count_if(is_expected).alias("expected"), count_if(~is_expected).alias(
        "written"
    )
    return combined_df.groupBy(*_KEY_COLUMNS).agg(*counts, is_altered.alias("altered"))


def verify_load(
    documents: DataFrame, folder: str, plan: ShredPlan = POLICY
) -> DataFrame:
    """Compare the tables in ``folder`` with those expected from the ``doc`` column of ``documents``.

    Returns ``expected_rows`` and ``written_rows`` per table, plus counts of keys that are missing, unexpected,
    duplicated, or altered in any value or foreign key. If all four are zero, referential integrity also holds.
    """
    spark = documents.sparkSession
    expected = col("expected")
    written = col("written")
    written_listing = build_written_listing(read_tables(spark, folder, plan), plan)
    mismatch_counts = map(
        count_if, (written == 0, expected == 0, written > 1, col("altered"))
    )
    with small_tasks(
        spark, estimate_shuffle_partitions(written_listing, FLAT_EXPANSION_FACTOR)
    ):
        keys = _tallies(build_expected_listing(documents, plan), written_listing)
        totals = (
            keys.groupBy("table_name")
            .agg(F.sum(expected), F.sum(written), *mismatch_counts)
            .collect()
        )
    columns = ["expected_rows", "written_rows", *MISMATCH_COLUMNS]
    counts_by_table = {name: counts for name, *counts in totals}
    report = [
        (table.name, *counts_by_table.get(table.name, [0] * len(columns)))
        for table in plan.tables
    ]
    return create_small_dataframe(
        spark,
        report,
        ", ".join(["table_name string", *(f"{name} bigint" for name in columns)]),
    )


def _classify_mismatch(plan: ShredPlan) -> Column:
    """Return the first known cause that explains why ``found`` differs from ``expected``.

    The ``cells`` and ``due`` columns must hold the row's written and expected values, respectively.
    """
    expected = col("expected")
    actual = col("found")
    swap_flags = zip_with(
        "due",
        "cells",
        lambda expected_cell, actual_cell: expected_cell.eqNullSafe(actual)
        & actual_cell.eqNullSafe(expected),
    )
    cause_conditions = {
        "wrong_ancestor": col("column_name").isin(
            [table.foreign_key for table in plan.tables]
        ),
        "swapped": array_contains(swap_flags, True),
        "null_or_empty": concat_ws("", expected, actual) == "",
        "word_null": lower(actual) == "null",
        "lost": concat_ws("", actual) == "",
        "padded": trim_whitespace(actual) == trim_whitespace(expected),
        "letter_case": upper(actual) == upper(expected),
        "leading_zeros": ltrim(actual, lit("0")) == ltrim(expected, lit("0")),
        "cut_off": expected.startswith(actual),
        "encoding": regexp_replace(expected, r"[^\x00-\x7F]", "?")
        == regexp_replace(actual, r"[^\x00-\x7F]", "?"),
        "shifted_date": expected.rlike(_DATE_PATTERN) & actual.rlike(_DATE_PATTERN),
    }
    return coalesce(
        *(when(condition, name) for name, condition in cause_conditions.items()),
        lit("other"),
    )


def _find_altered_cells(
    expected: DataFrame, written: DataFrame, keys: DataFrame, plan: ShredPlan
) -> DataFrame:
    """Return each mismatched value written for the given keys, with the number of ``rows`` that contain it."""
    expected_cells = lookup_join(expected, keys, _KEY_COLUMNS).withColumnRenamed(
        "cells", "due"
    )
    column_names = (
        lit(cell_names(plan, table)).cast("array<string>") for table in plan.tables
    )
    columns_by_table = map_from_arrays(
        lit([table.name for table in plan.tables]), array(*column_names)
    )
    cells = lookup_join(written, expected_cells, _KEY_COLUMNS).select(
        "*", posexplode("cells").alias("place", "found")
    )
    lookup_columns = {
        "column_name": get(columns_by_table[col("table_name")], "place"),
        "expected": get("due", "place"),
    }
    mismatched_cells = cells.withColumns(lookup_columns).filter(
        ~col("expected").eqNullSafe(col("found"))
    )
    grouped_by_value = mismatched_cells.groupBy(
        *_KEY_COLUMNS, "column_name", "expected", "found"
    )
    return grouped_by_value.agg(
        F.min(_classify_mismatch(plan)).alias("cause"), count("*").alias("rows")
    )


def find_mismatches(
    documents: DataFrame, written: DataFrame, plan: ShredPlan = POLICY
) -> DataFrame:
    """Return every mismatch between a load's ``written`` listing and its source ``documents``.

    Row count mismatches have a ``fault`` of ``missing``, ``unexpected`` or ``repeated`` and the key's number of written
    ``rows``. Each incorrect value is also reported as ``altered``, with its ``column_name``, ``expected`` and ``found``
    values, number of affected ``rows``, and a likely ``cause`` such as ``leading_zeros`` to help debug the loader.
    A correct load returns no rows. Row hashes identify the mismatched keys first, so only their cells are compared.
    """
    expected = stage(build_expected_listing(documents, plan), "expected-rows")
    written_count = col("written")
    mismatched_keys = _tallies(expected, written).filter(
        (col("expected") != 1) | (written_count != 1) | col("altered")
    )
    mismatched_keys = stage(mismatched_keys, "damaged-keys")
    fault_conditions = {
        "missing": written_count == 0,
        "unexpected": col("expected") == 0,
        "repeated": written_count > 1,
    }
    fault = explode(
        array_compact(
            array(
                *(when(condition, name) for name, condition in fault_conditions.items())
            )
        )
    )
    count_mismatches = mismatched_keys.select(
        *_KEY_COLUMNS, fault.alias("fault"), written_count.alias("rows")
    )
    value_mismatches = _find_altered_cells(
        expected, written, mismatched_keys.filter("altered").select(*_KEY_COLUMNS), plan
    )
    return count_mismatches.unionByName(
        value_mismatches.withColumn("fault", lit("altered")), allowMissingColumns=True
    )
