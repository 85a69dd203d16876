"""Text normalization helpers shared by all tables and reports."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    instr,
    lit,
    substr,
    substring_index,
    translate,
    when,
)

# Whitespace as defined by XML. Non-breaking spaces are treated as data.
WHITE_SPACE = " \t\r\n"


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    trimmed = trim_whitespace(text)
    return when(trimmed != "", trimmed)


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only strings."""
    return coalesce(trim_whitespace(text) != "", lit(False))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def role_prefix(name: Column) -> Column:
    """Extract the role prefix (``Postal`` from ``Postal: Acme``), or null if it is blank or there is no colon."""
    return when(name.contains(":"), trim_to_null(substring_index(name, ":", 1)))


def strip_role_prefix(name: Column) -> Column:
    """Remove the role prefix, if any (``Postal: Acme`` becomes ``Acme``). Return null if the result is blank."""
    return trim_to_null(substr(name, instr(name, ":") + 1))
