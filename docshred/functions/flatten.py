"""Flatten a typed subtree into the columns of one row."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import transform
from pyspark.sql.types import ArrayType, DataType

from docshred.functions.text import trim_to_null
from docshred.plans.layout import TEXT_FIELD, VALUE_TYPES, Element
from docshred.plans.naming import unique_names


@dataclass(frozen=True)
class Leaf:
    """A text node or attribute, identified by its element path and an optional struct field."""

    steps: tuple[Element, ...]
    field: str | None
    type: str

    @property
    def data_type(self) -> DataType:
        data_type = VALUE_TYPES[self.type]
        for step in self.steps:
            data_type = ArrayType(data_type) if step.repeated else data_type
        return data_type

    def value(self, node: Column) -> Column:
        """Extract this leaf's value from ``node``. Each repeated element on the path adds an array level."""
        if not self.steps:
            value = node[self.field] if self.field else node
            return (
                trim_to_null(value)
                if self.type == "string" and self.field in (None, TEXT_FIELD)
                else value
            )
        step = self.steps[0]
        rest = replace(self, steps=self.steps[1:])
        child = node[step.field]
        return (
            transform(child, lambda item: rest.value(item))
            if step.repeated
            else rest.value(child)
        )


def _walk_leaves(
    element: Element, steps: tuple[Element, ...], exclude: Collection[str]
) -> Iterator[tuple[str, str, Leaf]]:
    if element.text:
        yield element.tag, "", Leaf(
            steps, None if element.is_scalar else TEXT_FIELD, element.text
        )
    for attribute in element.attributes:
        yield element.tag, attribute.field, Leaf(steps, attribute.field, attribute.type)
    for child in element.children:
        child_steps = (*steps, child)
        if "/".join(step.tag for step in child_steps) not in exclude:
            yield from _walk_leaves(child, child_steps, exclude)


def get_leaves(
    element: Element,
    include: Collection[str] | None = None,
    exclude: Collection[str] = (),
) -> dict[str, Leaf]:
    """Return a subtree's text nodes and attributes, keyed by column name (``Tag`` or ``Tag_attribute``).

    ``exclude`` lists the relative paths of subtrees to skip; ``include`` keeps only the values of
    the given tags. On a name collision, the later leaf is named after its full path, so that no
    value overwrites another.
    """
    leaves, column_names, used_names = {}, {}, set()
    for tag, suffix, leaf in _walk_leaves(element, (), exclude):
        if include is None or tag in include:
            tags = [step.tag for step in leaf.steps]
            path = "/".join([*tags, f"@{suffix}"])
            leaves[path] = leaf
            column_names[path] = (
                "_".join(tags) if tag + suffix in used_names else tag
            ) + suffix
            used_names.add(column_names[path])
    return {name: leaves[path] for path, name in unique_names(column_names).items()}


def flatten_subtree(
    node: Column,
    element: Element,
    include: Collection[str] | None = None,
    exclude: Collection[str] = (),
) -> list[Column]:
    """Return one column per leaf of ``node``, named by ``get_leaves``. Text is trimmed and blanks become null."""
    return [
        leaf.value(node).alias(name)
        for name, leaf in get_leaves(element, include, exclude).items()
    ]
