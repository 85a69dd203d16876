"""Path-based table specifications for XML content that has no typed schema."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

ROOT = "root"
OWN_TEXT = "."

_TAG = r"[^\s/@]+"


@dataclass(frozen=True)
class TableEntry:
    """Specification of a table with one row per element at ``path``, relative to ``parent``.

    ``parent`` is a table name or ``root``. ``columns`` maps each column name to its source: ``.`` for the
    element's own text, ``@name`` for an attribute, or a tag for the text of the first child with that tag.
    """

    name: str
    parent: str
    path: str
    columns: dict[str, str] = field(default_factory=dict)


# Sections that senders add to a request outside its declared layout.
EXTRA_SECTIONS = (
    TableEntry("party", ROOT, "Producer/GeneralPartyInfo", {"id": "@id"}),
    TableEntry("site", "party", "Site", {"use": "@use", "zone": "ZoneCd"}),
    TableEntry("site_line", "site", "Line", {"line": OWN_TEXT}),
    TableEntry("name_alias", "party", "NameInfo/CommlName/Alias", {"alias": OWN_TEXT}),
    TableEntry("remark", ROOT, "Remark", {"remark": OWN_TEXT}),
)


def entries_from_json(text: str) -> list[TableEntry]:
    """Parse a table specification from a JSON array of objects with ``TableEntry`` fields."""
    return [TableEntry(**entry) for entry in json.loads(text)]


def sort_topologically(entries: Sequence[TableEntry]) -> list[TableEntry]:
    """Validate a table specification and sort it so that parents precede their children."""
    if not entries:
        raise ValueError("the specification names no table")
    seen_names = {ROOT}
    for entry in entries:
        if not re.fullmatch(r"[A-Za-z]\w*", entry.name):
            raise ValueError(
                f"table name {entry.name!r} must be a letter followed by letters, digits or '_'"
            )
        if entry.name.lower() in seen_names:
            raise ValueError(f"table name {entry.name!r} is used twice")
        if not re.fullmatch(rf"{_TAG}(/{_TAG})*", entry.path):
            raise ValueError(
                f"table {entry.name!r} has the invalid path {entry.path!r}"
            )
        for column, source in entry.columns.items():
            if not re.fullmatch(rf"@?{_TAG}", source):
                raise ValueError(
                    f"column {column!r} of table {entry.name!r} has the invalid source {source!r}"
                )
        seen_names.add(entry.name.lower())

    ordered = [entry for entry in entries if entry.parent == ROOT]
    for parent in ordered:
        ordered += [entry for entry in entries if entry.parent == parent.name]
    for entry in entries:
        if entry not in ordered:
            raise ValueError(
                f"table {entry.name!r} has the unknown parent {entry.parent!r}, or never reaches the root"
            )
    return ordered
