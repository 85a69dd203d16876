"""Infer a layout from all documents in a feed.

Spark's built-in XML schema inference reads ``007`` as a number. Here a path is numeric only if all of its
values round-trip unchanged.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    map_keys,
    map_values,
    posexplode,
    regexp_extract,
    transform,
)

from docshred.functions.arrays import flat_map, coalesce_empty
from docshred.functions.elements import attribute_path
from docshred.functions.text import trim_to_null
from docshred.functions.value_types import NO_VALUES, infer_common_type
from docshred.operators.relate import lookup_join
from docshred.plans.layout import Attribute, Element
from docshred.plans.limits import MAX_DEPTH, MAX_PATHS, check_plan_limit
from docshred.workspace import stage


def _path_occurrences(documents: DataFrame) -> DataFrame:
    """Return one ``value`` row per element and per ``attribute``, plus one row per attribute path in each document.

    The attribute path rows have a null ``path_index``. Arrays are zipped and exploded because Spark supports codegen
    for those operations but not for higher-order functions.
    """

    def get_attribute_paths(element: Column) -> Column:
        return transform(
            map_keys(element["attributes"]), lambda name: attribute_path(element, name)
        )

    elements = col("elements")
    position = col("place")
    paths = concat(
        elements["path"], array_distinct(flat_map(elements, get_attribute_paths))
    )
    fields = "path_index", "repeat", "attributes", "text"
    values = concat(array("text"), coalesce_empty(map_values("attributes")))
    return (
        documents.select(
            paths.alias("path"), *(elements[name].alias(name) for name in fields)
        )
        .select(inline(arrays_zip("path", *fields)))
        .select("*", map_keys("attributes").alias("names"))
        .select("*", posexplode(values).alias("place", "value"))
        .withColumns(
            {"attribute": get("names", position - 1), "value": trim_to_null("value")}
        )
    )


def profile_paths(documents: DataFrame, lossless: bool = True) -> DataFrame:
    """Profile the documents' ``elements``, returning one row per element or attribute path.

    ``messages`` counts the documents that contain the path and ``occurrences`` counts its instances. A path is
    ``repeated`` if any parent contains it more than once and ``optional`` if any parent lacks it. ``value_type`` is
    the narrowest type that fits all of its values; see ``infer_common_type``.
    """
    path_index = col("path_index")
    is_element = isnull("attribute")
    counts = stage(
        _path_occurrences(documents)
        .groupBy(concat_ws("/@", "path", "attribute").alias("path"))
        .agg(
            count_if(path_index.isNull() | (is_element & (path_index == 0))).alias(
                "messages"
            ),
            count(path_index).alias("occurrences"),
            count_if(is_element & col("repeat")).alias("repeats"),
            infer_common_type(col("value"), lossless).alias("value_type"),
        ),
        "paths",
    )
    parents = counts.select(
        col("path").alias("parent"), col("occurrences").alias("parents")
    )
    parents_with_path = col("occurrences") - col("repeats")
    return lookup_join(
        counts.withColumn("parent", regexp_extract("path", "(.*)/", 1)),
        parents,
        "parent",
        "left",
    ).select(
        "path",
        "messages",
        "occurrences",
        (col("repeats") > 0).alias("repeated"),
        coalesce(parents_with_path < col("parents"), lit(False)).alias("optional"),
        "value_type",
    )


def collect_paths(profile: DataFrame) -> list[Row]:
    """Collect a profile's rows, parents before children. Raises before collecting if they exceed ``MAX_PATHS``."""
    check_plan_limit(profile.count(), MAX_PATHS, "different paths")
    return sorted(profile.collect(), key=lambda row: row.path)


def propose_layout(profile: DataFrame, root: str) -> Element:
    """Build a layout that covers every path in a profile, with attributes and children sorted by name.

    Field names may still collide; use ``Element.with_unique_fields`` to resolve that.
    """
    rows = collect_paths(profile)
    rows_by_parent = defaultdict(list)
    check_plan_limit(
        max((row.path.count("/") for row in rows), default=0),
        MAX_DEPTH,
        "levels of nesting",
    )
    for row in rows:
        parent, _, name = row.path.rpartition("/")
        rows_by_parent[parent].append((name, row))

    def build_element(tag: str, row: Row) -> Element:
        members = rows_by_parent[row.path]
        attributes = tuple(
            Attribute(name[1:], _value_type(member) or "string")
            for name, member in members
            if name[0] == "@"
        )
        children = tuple(
            build_element(name, member) for name, member in members if name[0] != "@"
        )
        text_type = _value_type(row) or (None if members else "string")
        return Element(tag, children, attributes, text_type, row.repeated)

    return next(
        (build_element(tag, row) for tag, row in rows_by_parent[""] if tag == root),
        Element(root),
    )


def _value_type(row: Row) -> str | None:
    return None if row.value_type == NO_VALUES else row.value_type
