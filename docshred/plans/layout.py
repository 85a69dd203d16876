"""XML document layouts and their corresponding Spark schemas.

Layouts are declared instead of inferred on each load. Schema inference would read the code ``007`` as a
number and a single-element array as a struct, and either would change every content key.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from docshred.plans.naming import unique_names

TEXT_FIELD = "_VALUE"

VALUE_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
}


@dataclass(frozen=True)
class Attribute:
    """An XML attribute. ``type`` is a key of ``VALUE_TYPES``, and ``alias`` replaces the name on a collision."""

    name: str
    type: str = "string"
    alias: str | None = None

    @property
    def field(self) -> str:
        return f"_{self.alias or self.name}"


@dataclass(frozen=True)
class Element:
    """An XML element and its subtree.

    ``text`` is the type name of its text content, if any. ``alias`` replaces the tag on a name collision.
    """

    tag: str
    children: tuple[Element, ...] = ()
    attributes: tuple[Attribute, ...] = ()
    text: str | None = None
    repeated: bool = False
    alias: str | None = None

    @property
    def field(self) -> str:
        return self.alias or self.tag

    @property
    def height(self) -> int:
        """The number of levels in the subtree, including this element."""
        return 1 + max((child.height for child in self.children), default=0)

    @property
    def is_scalar(self) -> bool:
        """Whether the element contains only text and is therefore read as a scalar instead of a struct."""
        return self.text is not None and not self.children and not self.attributes

    @property
    def entry_type(self) -> DataType:
        """The Spark type of one occurrence, with struct fields ordered as text, attributes, then children."""
        if self.is_scalar:
            return VALUE_TYPES[self.text]
        struct = StructType()
        if self.text:
            struct.add(TEXT_FIELD, VALUE_TYPES[self.text])
        for attribute in self.attributes:
            struct.add(attribute.field, VALUE_TYPES[attribute.type])
        for child in self.children:
            struct.add(
                child.field,
                ArrayType(child.entry_type) if child.repeated else child.entry_type,
            )
        return struct

    def child(self, tag: str) -> Element:
        for child in self.children:
            if child.tag == tag:
                return child
        raise KeyError(f"{self.tag} has no child {tag}")

    def with_children(self, *new_children: Element) -> Element:
        return replace(self, children=self.children + new_children)

    def walk(self, prefix: str = "") -> Iterator[tuple[str, Element]]:
        """Yield ``(path, element)`` for this element and its descendants in pre-order."""
        path = prefix + self.tag
        yield path, self
        for child in self.children:
            yield from child.walk(path + "/")

    @property
    def names(self) -> dict[str, str]:
        """The name or alias of each element, keyed by path, and of each attribute, keyed by ``path/@name``."""
        names = {}
        for path, element in self.walk():
            names[path] = element.field
            names |= {
                f"{path}/@{attr.name}": attr.alias or attr.name
                for attr in element.attributes
            }
        return names

    @property
    def paths(self) -> frozenset[str]:
        return frozenset(self.names)

    def with_unique_fields(self, preferred: Collection[str] = ()) -> Element:
        """Alias the attributes and children whose field names collide under Spark's case-insensitive resolution.

        Names in ``preferred`` take priority. Remaining ties are broken in code point order.
        """
        requested_names = {f"@{attr.name}": attr.field for attr in self.attributes} | {
            c.tag: c.field for c in self.children
        }
        by_priority = sorted(
            requested_names.items(),
            key=lambda entry: (entry[0] not in preferred, entry[0]),
        )
        fields = unique_names(dict(by_priority), reserved=[TEXT_FIELD])
        aliases = {
            name: field
            for name, field in fields.items()
            if field != requested_names[name]
        }

        def alias_attribute(attr: Attribute) -> Attribute:
            return replace(
                attr,
                alias=aliases.get(f"@{attr.name}", "").removeprefix("_") or attr.alias,
            )

        def alias_child(child: Element) -> Element:
            return replace(
                child.with_unique_fields(preferred),
                alias=aliases.get(child.tag, child.alias),
            )

        attributes = tuple(map(alias_attribute, self.attributes))
        children = tuple(map(alias_child, self.children))
        return replace(self, attributes=attributes, children=children)
