"""Content keys: SHA-1 over compact JSON, so identical content gets the same key in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sha1, struct, to_json

from docshred.plans.tables import ShredPlan


def compact_json(value: Column | str) -> Column:
    """Serialize to JSON without extra whitespace or null fields, regardless of the session's JSON settings."""
    return to_json(value, {"ignoreNullFields": "true"})


def content_key(value: Column | str) -> Column:
    """Return a 40-character SHA-1 hex digest that depends only on a struct's field names and values."""
    return sha1(compact_json(value))


def child_element_key(
    parent_key: Column, element: Column, position: Column | None = None
) -> Column:
    """Derive a child's key from its content and parent key. ``position`` distinguishes identical array elements."""
    position_fields = [] if position is None else [position.alias("pos")]
    return content_key(
        struct(parent_key.alias("parent"), *position_fields, element.alias("elem"))
    )


def document_json(doc: Column, plan: ShredPlan) -> Column:
    """Return the JSON that is hashed to produce the document key."""
    return compact_json(struct(*(doc[name].alias(name) for name in plan.key_members)))


def document_key(doc: Column, plan: ShredPlan) -> Column:
    return sha1(document_json(doc, plan))
