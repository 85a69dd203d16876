"""Shred nested documents into relational tables without joins.

Each document is first converted to a tree of rows, where each node holds a key, the row's values, and an
array of rows per child table. This hashes every element exactly once, within its own document. A table is
then built by exploding one branch of the tree, with the ancestor keys as its foreign keys. The only
shuffle is the one that deduplicates documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from docshred.functions.arrays import evaluate_once, coalesce_empty
from docshred.functions.flatten import flatten_subtree, get_leaves
from docshred.functions.keys import child_element_key, compact_json, document_key
from docshred.operators.balance import ensure_min_partitions
from docshred.operators.relate import union_all
from docshred.plans.naming import quoted
from docshred.plans.tables import ShredPlan, Table


def with_document_key(df: DataFrame, plan: ShredPlan) -> DataFrame:
    """Keep the rows with a non-null ``doc`` and add its content key as ``doc_key``."""
    return df.filter(col("doc").isNotNull()).withColumn(
        "doc_key", document_key(col("doc"), plan)
    )


def distinct_documents(df: DataFrame, plan: ShredPlan) -> DataFrame:
    """Return ``doc`` and ``doc_key`` for each distinct document. Duplicates are also dropped before the shuffle."""
    return with_document_key(df.select("doc"), plan).dropDuplicates(["doc_key"])


def _build_row(
    plan: ShredPlan,
    table: Table,
    entry: Column,
    key: Column,
    target_tables: Sequence[Table],
) -> Column:
    children = plan.children(table)
    fields = [key.alias("key")]
    if table in target_tables:
        values = flatten_subtree(
            entry, plan.element(table), exclude=[child.tag for child in children]
        )
        fields.append(struct(*values).alias("values"))
    for child in children:
        if any(
            child == target or child in target.ancestors for target in target_tables
        ):
            fields.append(
                _build_child_rows(
                    plan, child, entry[child.tag], key, target_tables
                ).alias(child.stem)
            )
    return struct(*fields)


def _build_child_rows(
    plan: ShredPlan,
    table: Table,
    value: Column,
    parent_key: Column,
    target_tables: Sequence[Table],
) -> Column:
    def add_key(entry: Column, position: Column | None) -> Column:
        return struct(
            child_element_key(parent_key, entry, position).alias("key"),
            entry.alias("entry"),
        )

    entries = (
        coalesce_empty(transform(value, add_key))
        if plan.element(table).repeated
        else array(add_key(value, None))
    )
    if not table.even_if_missing:
        entries = F.filter(entries, lambda item: item["entry"].isNotNull())
    return transform(
        entries,
        lambda item: _build_row(plan, table, item["entry"], item["key"], target_tables),
    )


@lru_cache(maxsize=32)
def row_tree(
    plan: ShredPlan, target_table: Table | None = None, key: str = "doc_key"
) -> Column:
    """Build the row tree of column ``doc`` with root key ``key``, for ``target_table`` or by default all tables."""
    return _build_row(
        plan,
        plan.root,
        col("doc"),
        col(key),
        [target_table] if target_table else plan.tables,
    )


def rows_in_tree(tree: Column, table: Table) -> Column:
    """Return an array of all rows for ``table`` in a row tree."""
    if table.parent is None:
        return array(tree)
    return flatten(rows_in_tree(tree, table.parent)[table.stem])


def _table_rows_sql(table: Table) -> str:
    """Build the SQL expression for the array of a table's rows in column ``tree``, each with its keys and ``values``."""
    lineage = (*table.ancestors, table)
    row_vars = ["tree", *(f"row_{level}" for level in range(1, len(lineage)))]
    keys_sql = ", ".join(
        f"{row_var}.key AS {quoted(name)}"
        for row_var, name in zip(row_vars, table.key_columns)
    )
    rows_sql = f"array(struct({keys_sql}, {row_vars[-1]}.values AS values))"
    for level in range(len(lineage) - 1, 0, -1):
        rows_sql = f"flatten(transform({row_vars[level - 1]}.{quoted(lineage[level].stem)}, {row_vars[level]} -> {rows_sql}))"
    return rows_sql


def list_column(table: Table) -> str:
    """Return the quoted name of the ``row_lists`` column that holds a table's rows."""
    return quoted(f"rows_of_{table.stem}")


def row_lists(
    documents_df: DataFrame, plan: ShredPlan, *passthrough_cols: str
) -> DataFrame:
    """Replace each keyed ``doc`` with one array of rows per table. The arrays are null for a null document.

    Cache this DataFrame when writing all tables. Cached scans prune top-level columns, so each write decodes only its own.
    """
    trees_df = documents_df.select(
        *passthrough_cols,
        evaluate_once(when(isnotnull("doc"), row_tree(plan))).alias("tree"),
    )
    array_exprs = (
        f"if(tree IS NULL, NULL, {_table_rows_sql(table)}) AS {list_column(table)}"
        for table in plan.tables
    )
    return trees_df.selectExpr(*passthrough_cols, *array_exprs)


def _explode_rows(
    df: DataFrame, rows_sql: str, table: Table, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    *foreign_keys, primary_key = map(quoted, table.key_columns)
    table_cols = (
        ["values.*", primary_key] if table.key_last else [primary_key, "values.*"]
    )
    return df.selectExpr(*passthrough_cols, f"inline({rows_sql})").selectExpr(
        *foreign_keys, *table_cols, *passthrough_cols
    )


def table_rows(
    row_lists_df: DataFrame, table: Table, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract a table from the output of ``row_lists``: foreign keys, primary key and values, then ``passthrough_cols``."""
    return _explode_rows(row_lists_df, list_column(table), table, passthrough_cols)


def table_schema(plan: ShredPlan, table: Table) -> StructType:
    """Return the output schema of ``table_rows``, so a table can be read without schema inference."""
    *foreign_keys, primary_key = [
        StructField(name, StringType()) for name in table.key_columns
    ]
    leaves = get_leaves(
        plan.element(table), exclude=[child.tag for child in plan.children(table)]
    )
    values = [StructField(name, leaf.data_type) for name, leaf in leaves.items()]
    return StructType(
        [*foreign_keys, *values, primary_key]
        if table.key_last
        else [*foreign_keys, primary_key, *values]
    )


def cell_names(plan: ShredPlan, table: Table) -> list[str]:
    """Return a table's column names, excluding its primary key."""
    return [
        name for name in table_schema(plan, table).names if name != table.primary_key
    ]


def all_tables(
    row_lists_df: DataFrame, plan: ShredPlan, passthrough_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Return every table in the plan, keyed by output table name."""
    return {
        table.name: table_rows(row_lists_df, table, passthrough_cols)
        for table in plan.tables
    }


def shred_table(df: DataFrame, plan: ShredPlan, table: Table) -> DataFrame:
    """Shred one table from the distinct documents in ``df``. Only that table's branch is keyed and shuffled."""
    trees_df = with_document_key(ensure_min_partitions(df.select("doc")), plan).select(
        "doc_key", row_tree(plan, table).alias("tree")
    )
    return _explode_rows(
        trees_df.dropDuplicates(["doc_key"]), _table_rows_sql(table), table
    )


def union_table_rows(tables: Mapping[str, DataFrame], plan: ShredPlan) -> DataFrame:
    """Union all tables into one schema: ``table_name``, ``pk``, ``parent_key``, ``request_key`` and ``row_json``."""

    def to_common_schema(table: Table) -> DataFrame:
        df = tables[table.name]
        key_cols = table.key_columns
        value_cols = [quoted(name) for name in df.columns if name not in key_cols]
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.primary_key).alias("pk"),
            (
                col(table.parent.foreign_key)
                if table.parent
                else lit(None).cast("string")
            ).alias("parent_key"),
            col(key_cols[0]).alias("request_key"),
            compact_json(struct(*value_cols)).alias("row_json"),
        )

    return union_all(to_common_schema(table) for table in plan.tables)
