"""Shred XML with any root and nesting into relational tables, inferring the schema from the data."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    element_at,
    from_json,
    get,
    inline,
    lit,
    map_from_entries,
    sha1,
    struct,
    transform,
    try_element_at,
)

from docshred.functions.arrays import bind, flat_map
from docshred.functions.elements import cells_by_path, lineage, subtree
from docshred.functions.value_types import NO_VALUES
from docshred.functions.xml_rows import parse_keyed_elements
from docshred.operators import path_shred
from docshred.operators.inference import collect_paths, profile_paths
from docshred.operators.path_shred import REJECTED_MESSAGES, CellColumn, PathTable
from docshred.plans.limits import MAX_TABLES, check_plan_limit
from docshred.plans.naming import unique_names
from docshred.sinks.parquet import write_concurrently
from docshred.workspace import create_small_dataframe, staged

CATALOGUE = "catalogue"

_CATALOGUE_SCHEMA = (
    "table_name string, element_path string, parent_table string, row_count bigint, "
    "column_position int, column_name string, column_role string, source_path string, data_type string"
)


def _sanitize_path(path: str) -> str:
    """Convert a path to a safe column or directory name; Spark ignores directories that start with '_'."""
    return re.sub(r"\W+", "_", path).lstrip("_") or "x"


def _find_nearest_ancestor(path: str, candidates: Collection[str]) -> str | None:
    """Return the path itself or its nearest ancestor in ``candidates``, or None if there is no match."""
    while path and path not in candidates:
        path = path.rpartition("/")[0]
    return path or None


def _plan_tables(paths: Sequence[str]) -> list[PathTable]:
    """Plan one table per path, numbered from 1. Parent paths must precede their children."""
    names = unique_names(
        {path: _sanitize_path(path) for path in paths},
        reserved=[CATALOGUE, REJECTED_MESSAGES],
    )
    tables: dict[str, PathTable] = {}
    for number, path in enumerate(paths, 1):
        tables[path] = PathTable(
            number,
            names[path],
            names[path],
            path,
            tables.get(_find_nearest_ancestor(path, tables)),
        )
    return list(tables.values())


def _parse_with_rejects(messages: DataFrame, by_content: bool) -> DataFrame:
    """Parse messages into ``elements`` and ``root_key`` or a ``rejected`` record, deduplicating if ``by_content``."""
    elements = col("elements")
    root_key = col("root_key")
    keyed_elements = parse_keyed_elements("payload", path_shred.key_salt(by_content))
    parsed_df = path_shred.messages_to_parse(messages, by_content).select(
        "*", inline(array(keyed_elements))
    )
    columns = (
        "message_id",
        path_shred.rejection_record(messages, elements),
        elements,
        root_key,
    )
    return (
        path_shred.deduplicate_by_content(parsed_df, root_key, *columns)
        if by_content
        else parsed_df.select(*columns)
    )


def _lookup_path_number(path: Column, number_by_path: Mapping[str, int]) -> Column:
    """Look up a path's number. Spark map lookups are linear scans, so paths are hash-bucketed into small maps."""
    buckets = [{} for _ in range(len(number_by_path) + 1)]
    for known_path, number in number_by_path.items():
        buckets[crc32(known_path.encode()) % len(buckets)][known_path] = number
    bucket_maps = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return bucket_maps[(F.crc32(path.cast("binary")) % len(buckets)).cast("int")][path]


def _extract_table_rows(tables: Sequence[PathTable], paths: Collection[str]) -> Column:
    """Extract the rows of all tables in a single pass over the elements.

    An element's cells belong to the row of its nearest ancestor-or-self that has a table. Each non-root
    key is a hash of the parent key, the path and the ordinal.
    """
    elements = col("elements")
    table_numbers = {table.path: table.number for table in tables}
    owner_by_path = {
        path: table_numbers[_find_nearest_ancestor(path, table_numbers)]
        for path in paths
        if "/@" not in path
    }

    def append_child_key(keys: Column, ordinal: Column) -> Column:
        key = sha1(
            concat_ws(
                "/",
                element_at(keys, -1),
                elements[ordinal]["path"],
                elements[ordinal]["path_index"],
            )
        )
        return concat(keys, array(key))

    def build_rows(owner_tables: Column) -> Column:
        def is_row_element(ordinal: Column) -> Column:
            return ~owner_tables[ordinal].eqNullSafe(
                get(owner_tables, elements[ordinal]["parent"])
            )

        def build_row(row_element: Column, key_ordinals: Column) -> Column:
            table_number = owner_tables[row_element["ordinal"]]
            members = F.filter(
                subtree(elements, row_element),
                lambda member: owner_tables[member["ordinal"]] == table_number,
            )
            return struct(
                table_number.alias("table"),
                aggregate(key_ordinals, array("root_key"), append_child_key).alias(
                    "keys"
                ),
                row_element["path_index"].alias("ordinal"),
                get(elements, try_element_at(key_ordinals, lit(-2)))[
                    "path_index"
                ].alias("parent_ordinal"),
                map_from_entries(flat_map(members, cells_by_path)).alias("cells"),
            )

        def get_key_ordinals(row_element: Column) -> Column:
            return F.filter(
                lineage(elements, row_element),
                lambda ordinal: (ordinal > 0) & is_row_element(ordinal),
            )

        row_elements = F.filter(
            elements, lambda element: is_row_element(element["ordinal"])
        )
        return transform(
            row_elements,
            lambda element: bind(
                get_key_ordinals(element), lambda ordinals: build_row(element, ordinals)
            ),
        )

    return bind(
        transform(
            elements,
            lambda element: _lookup_path_number(element["path"], owner_by_path),
        ),
        build_rows,
    )


def _infer_columns(table: PathTable, value_profiles: Sequence[Row]) -> list[CellColumn]:
    tag = table.path.rpartition("/")[2]
    names = table.name_columns(
        {
            row.path: _sanitize_path(row.path.removeprefix(table.path) or tag)
            for row in value_profiles
        }
    )
    types = {
        row.path: "string" if row.value_type == NO_VALUES else row.value_type
        for row in value_profiles
    }
    return [CellColumn(path, names[path], types[path]) for path in sorted(names)]


def _build_catalogue_rows(
    table: PathTable, df: DataFrame, row_count: int
) -> list[tuple]:
    roles = {
        **dict.fromkeys(table.key_columns, "foreign_key"),
        table.key_columns[-1]: "key",
    }
    table_metadata = (
        table.name,
        table.path,
        table.parent and table.parent.name,
        row_count,
    )
    catalogue_rows = []
    for position, field in enumerate(df.schema):
        source = field.metadata.get(path_shred.SOURCE)
        role = "value" if source else roles.get(field.name, "place")
        catalogue_rows.append(
            (
                *table_metadata,
                position,
                field.name,
                role,
                source,
                field.dataType.simpleString(),
            )
        )
    return catalogue_rows


def _build_tables(
    shredded_df: DataFrame, tables: Sequence[PathTable], profile: list[Row]
) -> Iterator[tuple[str, DataFrame]]:
    row_counts = {row.path: row.occurrences for row in profile}
    value_profiles = {table.path: [] for table in tables}
    for row in profile:
        if "/@" in row.path or row.value_type != NO_VALUES:
            value_profiles[_find_nearest_ancestor(row.path, value_profiles)].append(row)
    catalogue = []
    for table in tables:
        df = path_shred.pivot_table(
            shredded_df, table, _infer_columns(table, value_profiles[table.path])
        )
        catalogue += _build_catalogue_rows(table, df, row_counts[table.path])
        yield table.name, df
    yield REJECTED_MESSAGES, path_shred.rejected_messages(shredded_df)
    yield CATALOGUE, create_small_dataframe(
        shredded_df.sparkSession, catalogue, _CATALOGUE_SCHEMA
    ).hint("rebalance")


def load_unknown_layout(
    messages: DataFrame, output: str, by_content: bool = False
) -> dict[str, DataFrame]:
    """Write a table for each root and each repeating element, plus a ``catalogue`` of their columns.

    Messages are parsed once; their elements are then profiled and shredded. Non-repeating elements are
    flattened into the nearest ancestor table, so each attribute and text value maps to exactly one cell. Each
    column gets the narrowest type that preserves all its values as written. Rows include a primary key, their
    ancestors' keys and their position in the message. For ``by_content`` see ``path_shred``.

    Only malformed messages go to ``rejected_messages``. If the inferred schema exceeds the table or column
    limits, ``SchemaTooLarge`` is raised before anything is written.

    Table names come from the data, so existing directories are never overwritten. Returns all written tables.
    """
    with staged(_parse_with_rejects(messages, by_content), "elements") as parsed_df:
        profile = collect_paths(profile_paths(parsed_df))
        table_paths = [
            row.path for row in profile if row.repeated or "/" not in row.path
        ]
        check_plan_limit(len(table_paths), MAX_TABLES, "roots and repeating elements")
        tables = _plan_tables(table_paths)
        with path_shred.stage_rows(
            parsed_df, _extract_table_rows(tables, [row.path for row in profile])
        ) as shredded_df:
            return write_concurrently(
                messages.sparkSession,
                _build_tables(shredded_df, tables, profile),
                output,
                mode="errorifexists",
            )
