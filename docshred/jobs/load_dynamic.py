"""Shred messages into the eight policy tables, deriving the columns from XML tags and attributes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from docshred.functions.xml_rows import TaggedCells
from docshred.operators import path_shred
from docshred.operators.path_shred import REJECTED_MESSAGES, CellColumn, PathTable
from docshred.operators.relate import union_all
from docshred.plans import policy
from docshred.plans.policy import POLICY
from docshred.plans.tables import Table
from docshred.sinks.parquet import write_concurrently

_HEADER_TAGS = {child.tag for child in policy.LAYOUT.children if child.text}
_TAX_TAGS = {element.tag for _, element in POLICY.element(policy.TAX_IDENTITIES).walk()}
_CELLS = {
    policy.REQUESTS: TaggedCells("first children", only=_HEADER_TAGS),
    policy.PRODUCERS: TaggedCells("element"),
    policy.ITEM_IDS: TaggedCells("subtree"),
    policy.PARTIES: TaggedCells("element"),
    policy.NAMES: TaggedCells("element"),
    policy.COMMERCIAL_NAMES: TaggedCells(
        "subtree", without={policy.NAMES.tag, *_TAX_TAGS}
    ),
    policy.TAX_IDENTITIES: TaggedCells("subtree", only=_TAX_TAGS, required=True),
    policy.PRODUCER_INFOS: TaggedCells("subtree"),
}


def section(table: Table) -> PathTable:
    table_number = POLICY.tables.index(table)
    if table.parent is None:
        return PathTable(table_number, table.name, table.stem, table.tag)
    parent = section(table.parent)
    # The two child sections of NameInfo split its content, so each has one row per NameInfo.
    path = parent.path if table.parent is policy.NAMES else f"{parent.path}/{table.tag}"
    return PathTable(table_number, table.name, table.stem, path, parent)


def collect_sections(
    messages: DataFrame, by_content: bool
) -> AbstractContextManager[DataFrame]:
    """Stage the rows of the eight policy tables using ``path_shred.stage_shredded_rows``."""
    return path_shred.stage_shredded_rows(
        messages,
        [section(table).cut(cells) for table, cells in _CELLS.items()],
        by_content,
    )


def _build_wide_tables(shredded_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    cell_names_by_table = path_shred.collect_cell_names(shredded_df)
    for path_table in map(section, POLICY.tables):
        column_names = path_table.name_columns(
            {source: source for source in cell_names_by_table[path_table.number]}
        )
        yield path_table.name, path_shred.pivot_table(
            shredded_df,
            path_table,
            [CellColumn(*item) for item in column_names.items()],
        )
    yield REJECTED_MESSAGES, path_shred.rejected_messages(shredded_df)


def load_dynamic(
    messages: DataFrame, output: str, by_content: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the eight policy tables, inferring each table's columns from all messages.

    An element produces a ``Tag_attribute`` column per attribute and a ``Tag`` column for its untrimmed text. If there
    are too many columns, ``SchemaTooLarge`` is raised before anything is written. Messages that are not well-formed
    requests go to ``rejected_messages``. For ``by_content`` see ``path_shred``. Returns the written tables.
    """
    with collect_sections(messages, by_content) as shredded_df:
        return write_concurrently(
            messages.sparkSession, _build_wide_tables(shredded_df), output
        )


def unpivot_dynamic_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the result of ``load_dynamic`` to a fixed schema with one row per non-null cell."""

    def unpivot_table(table: Table) -> DataFrame:
        df = tables[table.name]
        exploded_cells = inline(path_shred.unpivot_cells(df)).alias(
            "column_name", "value"
        )
        return df.select(
            "message_id", lit(table.tag).alias("section"), "ordinal", exploded_cells
        )

    return union_all(unpivot_table(table) for table in POLICY.tables).filter(
        col("value").isNotNull()
    )
