"""Shred messages into relational tables whose schemas need not be known in advance.

A single pass over the messages extracts the rows of all tables, each with its keys and a map of named cells, and
stages them partitioned by table. Column names can then be discovered from the cells, and each table pivoted to one
column per name by reading only its own partition. Keys are chained within the document, so no join is needed.

Keys hash the normalized document, so formatting never affects them. With ``by_content`` they hash nothing else, and
identical documents are deduplicated. Otherwise the keys are salted with the message ID, so each message has its own rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    explode,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from docshred.functions.arrays import evaluate_once
from docshred.functions.encodings import is_undecodable
from docshred.functions.text import has_text
from docshred.functions.xml_rows import (
    SelectedCells,
    RowSelector,
    TaggedCells,
    list_rows,
)
from docshred.operators.balance import ensure_min_partitions
from docshred.operators.relate import filter_by_keys
from docshred.plans.layout import VALUE_TYPES
from docshred.plans.limits import MAX_PATHS, check_plan_limit
from docshred.plans.naming import quoted, unique_names
from docshred.session import small_tasks
from docshred.workspace import staged

POSITION_COLUMNS = ("message_id", "ordinal", "parent_ordinal")
REJECTED_MESSAGES = "rejected_messages"
# Metadata key that stores the source cell name of a value column.
SOURCE = "source"


@dataclass(frozen=True)
class PathTable:
    """A table with one row per element at ``path``, which equals or is nested under the parent's path.

    ``number`` identifies the table's rows in the staged data.
    """

    number: int
    name: str
    stem: str
    path: str
    parent: PathTable | None = None

    @property
    def lineage(self) -> tuple[PathTable, ...]:
        """The tables from the root down to this one."""
        return (*self.parent.lineage, self) if self.parent else (self,)

    @property
    def key_columns(self) -> list[str]:
        return [
            f"{'PK' if table is self else 'FK'}_{table.stem}" for table in self.lineage
        ]

    def name_columns(
        self, requested_names: dict[str, str], taken: Sequence[str] = ()
    ) -> dict[str, str]:
        """Map cell names to unique column names that do not collide with key, position or ``taken`` columns."""
        return unique_names(
            requested_names, reserved=[*self.key_columns, *POSITION_COLUMNS, *taken]
        )

    def cut(self, cells: TaggedCells | SelectedCells) -> RowSelector:
        parent_segments = self.parent.path.split("/") if self.parent else []
        return RowSelector(
            self.number,
            self.parent and self.parent.number,
            self.path.split("/")[len(parent_segments) :],
            cells,
        )


@dataclass(frozen=True)
class CellColumn:
    """A mapping from the cells named ``source`` to the output column ``name``."""

    source: str
    name: str
    type: str = "string"


def messages_to_parse(messages_df: DataFrame, by_content: bool) -> DataFrame:
    """Drop redelivered messages, unless ``deduplicate_by_content`` will remove them later."""
    # Evaluate the scan's partition count with the same task size that ``stage_rows`` uses.
    with small_tasks(messages_df.sparkSession):
        return (
            ensure_min_partitions(messages_df)
            if by_content
            else messages_df.dropDuplicates(["message_id"])
        )


def key_salt(by_content: bool) -> Column:
    return lit("") if by_content else concat_ws("", "message_id")


def rejection_record(messages_df: DataFrame, parsed: Column) -> Column:
    """Return a struct of the message and its ``fault`` if the ``parsed`` array is null or empty, otherwise null."""
    error_reason = (
        when(parsed.isNotNull(), "wrong_root")
        .when(is_undecodable(col("payload")), "undecodable")
        .when(has_text("payload"), "malformed")
        .otherwise("empty")
    )
    return when(
        get(parsed, 0).isNull(),
        struct(*messages_df.columns, error_reason.alias("fault")),
    ).alias("rejected")


def _arrival_order_columns(messages_df: DataFrame) -> list[str]:
    return [
        name for name in ("received_at", "message_id") if name in messages_df.columns
    ]


def deduplicate_by_content(
    parsed_df: DataFrame, content_key: Column, *columns: Column | str
) -> DataFrame:
    """Return ``columns`` of the earliest message per content key, or per message ID where the key is null."""
    arrival_order = struct(*_arrival_order_columns(parsed_df))
    grouped = parsed_df.groupBy(
        content_key.alias("content"),
        when(content_key.isNull(), col("message_id")).alias("id"),
    )
    return grouped.agg(min_by(struct(*columns), arrival_order).alias("first")).select(
        "first.*"
    )


@contextmanager
def stage_rows(
    messages_df: DataFrame,
    rows: Column | str,
    passthrough_cols: Sequence[str] = ("message_id",),
) -> Iterator[DataFrame]:
    """Stage the exploded ``rows`` and ``rejected`` records, partitioned by table, for the duration of the context.

    Tasks are kept small because each one sorts all its rows by table, and the rows are many times larger than the messages.
    """
    exploded_df = messages_df.select(*passthrough_cols, "rejected", inline_outer(rows))
    with ExitStack() as stack:
        with small_tasks(messages_df.sparkSession):
            staged_df = stack.enter_context(
                staged(exploded_df, "rows", partition_by="table", dense=True)
            )
        yield staged_df


@contextmanager
def _stage_deduplicated_rows(
    parsed_df: DataFrame, root_numbers: Sequence[int]
) -> Iterator[DataFrame]:
    """Run ``stage_rows``, then ``deduplicate_by_content`` on the root keys only, to avoid shuffling the cells."""
    indexed_df = parsed_df.withColumn("delivery", monotonically_increasing_id())
    with stage_rows(
        indexed_df, "rows", ["delivery", *_arrival_order_columns(parsed_df)]
    ) as staged_df:
        roots_df = staged_df.filter(isnull("table") | col("table").isin(*root_numbers))
        with (
            staged(
                deduplicate_by_content(roots_df, get("keys", 0), "delivery"), "first"
            ) as earliest_df,
            staged(
                roots_df.select("delivery").join(earliest_df, "delivery", "left_anti"),
                "later",
            ) as duplicates_df,
        ):
            yield filter_by_keys(
                staged_df, earliest_df, duplicates_df, "delivery"
            ).drop("delivery", "received_at")


def stage_shredded_rows(
    messages_df: DataFrame, selectors: Sequence[RowSelector], by_content: bool
) -> AbstractContextManager[DataFrame]:
    """Stage the rows extracted by ``selectors``. Messages that yield no rows are kept for ``rejected_messages``."""
    rows = col("rows")
    extracted_rows = evaluate_once(
        list_rows("payload", key_salt(by_content), selectors)
    )
    parsed_df = messages_to_parse(messages_df, by_content).select(
        "*", extracted_rows.alias("rows")
    )
    parsed_df = parsed_df.select(
        *_arrival_order_columns(messages_df), rejection_record(messages_df, rows), rows
    )
    root_numbers = [
        selector.number for selector in selectors if selector.parent is None
    ]
    return (
        _stage_deduplicated_rows(parsed_df, root_numbers)
        if by_content
        else stage_rows(parsed_df, rows)
    )


def rejected_messages(staged_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their ``fault``: ``empty``, ``undecodable``, ``malformed`` or ``wrong_root``."""
    return staged_df.filter(isnull("table") & isnotnull("rejected")).select(
        "rejected.*"
    )


def collect_cell_names(staged_df: DataFrame) -> dict[int, list[str]]:
    """Collect the sorted cell names per table number. Raise ``SchemaTooLarge`` if the total exceeds ``MAX_PATHS``."""
    names_df = staged_df.select("table", explode(map_keys("cells"))).distinct()
    name_rows = names_df.orderBy(names_df.columns).take(MAX_PATHS + 1)
    if len(name_rows) > MAX_PATHS:
        check_plan_limit(names_df.count(), MAX_PATHS, "different columns")
    names_by_table = defaultdict(list)
    for table_number, name in name_rows:
        names_by_table[table_number].append(name)
    return names_by_table


def pivot_table(
    staged_df: DataFrame, table: PathTable, columns: Sequence[CellColumn]
) -> DataFrame:
    """Pivot one table to wide format: keys from the root down, position columns, then the given ``columns``.

    ``ordinal`` numbers the table's rows within a message, and ``parent_ordinal`` is null for the root
    and its direct children.
    """

    def extract_value(column: CellColumn) -> Column:
        typed_value = cells[column.source].try_cast(VALUE_TYPES[column.type])
        return typed_value.alias(column.name, metadata={SOURCE: column.source})

    cells = col("cells")
    keys = [
        col("keys")[level].alias(name) for level, name in enumerate(table.key_columns)
    ]
    return staged_df.filter(col("table") == table.number).select(
        *keys, *POSITION_COLUMNS, *map(extract_value, columns)
    )


def value_columns(df: DataFrame) -> dict[str, str]:
    """Map each source cell name to its quoted column name in a pivoted table."""
    return {
        field.metadata[SOURCE]: quoted(field.name)
        for field in df.schema
        if SOURCE in field.metadata
    }


def unpivot_cells(df: DataFrame) -> Column:
    """Unpivot string columns from ``pivot_table`` into a ``key``/``value`` array, sorted by key and including nulls."""
    columns = dict(sorted(value_columns(df).items()))
    array_type = "array<string>"
    names = lit(list(columns)).cast(array_type)
    values = array(*columns.values()).cast(array_type)
    return arrays_zip(names.alias("key"), values.alias("value"))
