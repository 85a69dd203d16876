"""Naming helpers for tables and columns inferred from the data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

MAX_NAME_BYTES = 200


def unique_names(
    requested_names: Mapping[str, str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each source to its requested name, appending a hash of the source if the name collides or is too long.

    Names are compared case-insensitively, as in Spark and many file systems. Earlier sources take
    priority. A name too long for a directory is truncated to its first character plus its suffix.
    """
    used_names = {name.lower() for name in reserved}
    names = {}
    for source, name in requested_names.items():
        if name.lower() in used_names or len(name.encode()) > MAX_NAME_BYTES:
            suffix = (
                name[1:]
                .encode()[len(name[:1].encode()) - MAX_NAME_BYTES :]
                .decode(errors="ignore")
            )
            name = f"{name[:1]}{suffix}_{hashlib.sha1(source.encode()).hexdigest()[:8]}"
        used_names.add(name.lower())
        names[source] = name
    return names


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
