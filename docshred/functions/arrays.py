"""Array helpers that operate within a row, so per-document grouping and counting need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    flatten,
    get,
    sequence,
    sort_array,
    struct,
    transform,
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Spark inlines a projected expression into every downstream filter on it, unless it is inside a generator.
    """
    return explode(array(expr))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def coalesce_empty(items: Column) -> Column:
    return coalesce(items, array())


def filter_non_null(items: Column | str) -> Column:
    """Return the non-null elements of an array, treating a null array as empty."""
    return coalesce_empty(F.filter(items, lambda item: item.isNotNull()))


def count_where(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(coalesce_empty(items), condition))


def flat_map(items: Column | str, func: Callable[..., Column]) -> Column:
    """Map ``func(item)`` or ``func(item, index)`` over an array and flatten the result. Null arrays count as empty."""
    return flatten(filter_non_null(transform(items, func)))


def _transform_groups(
    items: Column, field: str, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Sort the structs and return ``func(sorted_items, first_index, last_index)`` for each value of ``field``."""

    def split_groups(sorted_items: Column) -> Column:
        group_starts = F.filter(
            transform(sorted_items, lambda _, index: index),
            lambda index: (index == 0)
            | ~get(sorted_items, index - 1)[field].eqNullSafe(
                sorted_items[index][field]
            ),
        )

        def map_group(starts: Column, start: Column, group_index: Column) -> Column:
            return func(
                sorted_items,
                start,
                coalesce(get(starts, group_index + 1), F.size(sorted_items)) - 1,
            )

        return bind(
            group_starts,
            lambda starts: transform(
                starts, lambda start, i: map_group(starts, start, i)
            ),
        )

    return bind(sort_array(items), split_groups)


def group_by_field(items: Column, field: str) -> Column:
    """Group structs into one sorted array per value of ``field``, which must be their first field."""

    def slice_group(sorted_items: Column, first: Column, last: Column) -> Column:
        return transform(sequence(first, last), lambda index: sorted_items[index])

    return _transform_groups(items, field, slice_group)


def summarize_by_field(items: Column, field: str) -> Column:
    """Like ``group_by_field``, but return only each group's ``least`` and ``greatest`` struct and its ``size``."""

    def summarize_group(sorted_items: Column, first: Column, last: Column) -> Column:
        size = (last - first + 1).alias("size")
        return struct(
            sorted_items[first].alias("least"),
            sorted_items[last].alias("greatest"),
            size,
        )

    return _transform_groups(items, field, summarize_group)
