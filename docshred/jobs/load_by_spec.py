"""Shred additional message sections into linked tables, using a specification of paths and columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from docshred.functions.xml_rows import SelectedCells
from docshred.operators import path_shred
from docshred.operators.path_shred import CellColumn, PathTable
from docshred.operators.relate import union_all
from docshred.plans.path_tables import ROOT, TableEntry, sort_topologically
from docshred.plans.policy import ROW_TAG
from docshred.sinks.parquet import write_tables


def load_by_spec(
    messages: DataFrame,
    output: str,
    entries: Sequence[TableEntry],
    root_tag: str = ROW_TAG,
    by_content: bool = False,
) -> dict[str, DataFrame]:
    """Write one linked table per specification entry. The specification is validated before any data is read.

    Every row has a primary key, foreign keys to its ancestors up to ``FK_root``, and its position in the message.
    Text is trimmed and attributes are left unchanged. For ``by_content``, see ``path_shred``.
    Returns the written tables.
    """
    entries = sort_topologically(entries)
    path_tables = {ROOT: PathTable(0, ROOT, ROOT, root_tag)}
    for number, entry in enumerate(entries, 1):
        parent = path_tables[entry.parent]
        path_tables[entry.name] = PathTable(
            number, entry.name, entry.name, f"{parent.path}/{entry.path}", parent
        )

    def build_columns(entry: TableEntry) -> list[CellColumn]:
        column_names = path_tables[entry.name].name_columns(
            {name: name for name in entry.columns}
        )
        return [CellColumn(source, name) for source, name in column_names.items()]

    selectors = [
        path_tables[entry.name].cut(SelectedCells(entry.columns)) for entry in entries
    ]
    with path_shred.stage_shredded_rows(
        messages, [path_tables[ROOT].cut(SelectedCells({})), *selectors], by_content
    ) as shredded_df:
        tables = {
            entry.name: path_shred.pivot_table(
                shredded_df, path_tables[entry.name], build_columns(entry)
            )
            for entry in entries
        }
        return write_tables(tables, output)


def spec_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables from ``load_by_spec``, renaming their value columns to ``value_1``, ``value_2`` and so on."""
    value_cols = {
        name: list(map(col, path_shred.value_columns(df).values()))
        for name, df in tables.items()
    }
    max_cols = max(map(len, value_cols.values()))

    def to_common_schema(name: str) -> DataFrame:
        padded_cols = value_cols[name] + [lit(None).cast("string")] * (
            max_cols - len(value_cols[name])
        )
        aliased_cols = [
            column.alias(f"value_{number}")
            for number, column in enumerate(padded_cols, 1)
        ]
        return tables[name].select(
            lit(name).alias("table_name"), *path_shred.POSITION_COLUMNS, *aliased_cols
        )

    return union_all(to_common_schema(name) for name in tables)
