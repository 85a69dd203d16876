"""Mapping of layout elements to relational tables and their key columns."""

from __future__ import annotations

from dataclasses import dataclass

from docshred.plans.layout import Element


@dataclass(frozen=True)
class Table:
    """Definition of a table with one row per ``tag`` element directly under a ``parent`` element.

    The key column is named ``PK_<stem>`` in this table and ``FK_<stem>`` in every descendant table.
    ``even_if_missing`` emits a row of null values when the parent lacks the element, and ``key_last``
    places the key after the value columns.
    """

    name: str
    tag: str
    stem: str
    parent: Table | None = None
    even_if_missing: bool = False
    key_last: bool = False

    @property
    def primary_key(self) -> str:
        return f"PK_{self.stem}"

    @property
    def foreign_key(self) -> str:
        return f"FK_{self.stem}"

    @property
    def ancestors(self) -> tuple[Table, ...]:
        """The ancestor tables, root first."""
        return (*self.parent.ancestors, self.parent) if self.parent else ()

    @property
    def key_columns(self) -> list[str]:
        """The foreign key columns, root first, followed by the primary key column."""
        return [ancestor.foreign_key for ancestor in self.ancestors] + [
            self.primary_key
        ]


@dataclass(frozen=True)
class ShredPlan:
    """A layout and the tables it is shredded into, in write order with the root first.

    The document key hashes ``leading_members`` in the given order, then the remaining fields in layout
    order. Null fields are not hashed, so adding a field does not change the keys of documents that lack it.
    """

    layout: Element
    tables: tuple[Table, ...]
    leading_members: tuple[str, ...] = ()

    @property
    def root(self) -> Table:
        return self.tables[0]

    @property
    def key_members(self) -> list[str]:
        remaining_members = [
            name
            for name in self.layout.entry_type.names
            if name not in self.leading_members
        ]
        return [*self.leading_members, *remaining_members]

    def children(self, table: Table) -> list[Table]:
        return [child for child in self.tables if child.parent == table]

    def element(self, table: Table) -> Element:
        return (
            self.element(table.parent).child(table.tag) if table.parent else self.layout
        )
