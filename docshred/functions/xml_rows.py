"""Shred XML into keyed rows at given paths in one Arrow UDF. ``from_xml`` cannot do this without a schema."""

import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from hashlib import sha1
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from docshred.functions.text import WHITE_SPACE
from docshred.functions.xml_tree import ELEMENT, flatten_elements, own_text, parse_roots
from docshred.plans.path_tables import OWN_TEXT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW = pa.struct(
    {
        "table": pa.int32(),
        "keys": pa.list_(pa.string()),
        "ordinal": pa.int32(),
        "parent_ordinal": pa.int32(),
        "cells": pa.map_(pa.string(), pa.string()),
    }
)
_KEYED_ELEMENTS = pa.struct({"elements": pa.list_(ELEMENT), "root_key": pa.string()})


class TaggedCells(NamedTuple):
    """Extract attributes as ``Tag_attribute`` cells and non-blank text as ``Tag`` cells.

    ``scope`` selects the nodes to read: the ``element`` itself, its whole ``subtree`` or its ``first children`` (the
    first child with each tag). ``only`` is an optional tag allowlist and ``without`` a denylist. If cell names
    collide, the last value is kept. With ``required``, an element with no cells produces no row.
    """

    scope: str
    only: Collection[str] | None = None
    without: Collection[str] = ()
    required: bool = False

    def _nodes(self, node):
        if self.scope == "first children":
            first_by_tag = {child.tag: child for child in reversed(node)}
            return [child for child in node if first_by_tag[child.tag] is child]
        return node.iter() if self.scope == "subtree" else [node]

    def of(self, node):
        cells = {}
        for element in self._nodes(node):
            if element.tag not in self.without and (
                self.only is None or element.tag in self.only
            ):
                for name, value in element.items():
                    cells[f"{element.tag}_{name}"] = value
                if (text := own_text(element)).strip(WHITE_SPACE):
                    cells[element.tag] = text
        return cells if cells or not self.required else None


class SelectedCells(NamedTuple):
    """Extract the cells specified by a ``TableEntry``. Text is trimmed, and blank text becomes null."""

    sources: Mapping[str, str]

    def of(self, node):
        def extract_value(source):
            if source.startswith("@"):
                return node.get(source[1:])
            element = (
                node
                if source == OWN_TEXT
                else next((child for child in node if child.tag == source), None)
            )
            return (
                None
                if element is None
                else own_text(element).strip(WHITE_SPACE) or None
            )

        return {name: extract_value(source) for name, source in self.sources.items()}


class RowSelector(NamedTuple):
    """Select one row for table ``number`` per element at the tag path ``steps``, relative to a ``parent`` row."""

    number: int
    parent: int | None
    steps: Sequence[str]
    cells: TaggedCells | SelectedCells


def _escape_xml(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _make_canonicalizer(root):
    """Return a function that maps any element in the tree to the canonical form defined by ``elements.element_keys``."""
    tokens, starts, ends, stack = [], {}, {}, [root]
    while stack:
        node = stack.pop()
        if node in starts:
            tokens.append(f"</{node.tag}>")
            ends[node] = len(tokens)
        else:
            attrs = [
                f' {name}="{_escape_xml(value).replace('"', "&quot;")}"'
                for name, value in sorted(node.items())
            ]
            starts[node] = len(tokens)
            tokens.append(
                f"<{node.tag}{''.join(attrs)}>{_escape_xml(own_text(node).strip(WHITE_SPACE))}"
            )
            stack += [node, *reversed(node)]
    return lambda node: "".join(tokens[starts[node] : ends[node]])


def _rows(root, salt, selectors_by_parent):
    rows = []
    counts = Counter()
    canonicalize = _make_canonicalizer(root)

    def visit(table, parent_node, keys, parent_ordinal):
        for selector in selectors_by_parent.get(table, ()):
            nodes = [parent_node]
            for tag in selector.steps:
                nodes = [child for node in nodes for child in node if child.tag == tag]
            table_label = f"/{selector.number}/" if salt else ""
            for ordinal, node in enumerate(nodes, counts[selector.number]):
                if (cells := selector.cells.of(node)) is not None:
                    prefix = f"{keys[-1]}{table_label}{ordinal}" if keys else salt
                    key_chain = [
                        *keys,
                        sha1(f"{prefix}{canonicalize(node)}".encode()).hexdigest(),
                    ]
                    rows.append(
                        (selector.number, key_chain, ordinal, parent_ordinal, cells)
                    )
                    visit(selector.number, node, key_chain, ordinal if keys else None)
            counts[selector.number] += len(nodes)

    visit(None, [root], [], None)
    return rows


def list_rows(
    xml: Column | str, salt: Column, selectors: Sequence[RowSelector]
) -> Column:
    """Return a document's rows, root first: empty if no selector matches the root, null if the XML is not well-formed.

    Each row has its ``table``, its ``keys`` from the root's down to its own, its ``ordinal`` among that table's
    elements, the ``parent_ordinal`` unless the parent is the root, and its ``cells``.

    The root key is the SHA-1 of ``salt`` and the root's canonical form. Every other key hashes the parent key, the
    ordinal and the canonical form, so keys do not depend on formatting. With a non-empty salt, the table number is
    hashed too; otherwise, tables that share an element also share its key.
    """
    selectors_by_parent = defaultdict(list)
    for selector in selectors:
        selectors_by_parent[selector.parent].append(selector)

    @arrow_udf(from_arrow_type(pa.list_(_ROW)))
    def row_lists(texts: pa.Array, salts: pa.Array) -> pa.Array:
        documents = zip(parse_roots(texts), salts.to_pylist())
        doc_rows = [
            None if root is None else _rows(root, doc_salt, selectors_by_parent)
            for root, doc_salt in documents
        ]
        return pa.array(doc_rows, pa.list_(_ROW))

    return row_lists(xml, salt)


def _parse_keyed_elements_batch(texts: pa.Array, salts: pa.Array) -> pa.Array:
    keys = []

    def record_root_key(root, salt):
        keys.append(
            None
            if root is None
            else sha1(f"{salt}{_make_canonicalizer(root)(root)}".encode()).hexdigest()
        )
        return root

    elements = flatten_elements(
        map(record_root_key, parse_roots(texts), salts.to_pylist())
    )
    return pa.StructArray.from_arrays(
        [elements, pa.array(keys, pa.string())], fields=list(_KEYED_ELEMENTS)
    )


def parse_keyed_elements(xml: Column | str, salt: Column) -> Column:
    """Return ``elements`` (see ``xml_tree.list_elements``) and ``root_key`` (see ``list_rows``) from a single parse."""
    return arrow_udf(_parse_keyed_elements_batch, from_arrow_type(_KEYED_ELEMENTS))(
        xml, salt
    )
