"""Parse XML strings into a layout's schema with Spark's built-in parser.

``from_xml`` is fast but lenient. It ignores the root tag's name and any trailing content, matches
names case-insensitively, keeps the last duplicate of a non-repeated element, and drops whitespace
between comments. Every element is therefore parsed as an array and then converted to the layout, and
``is_plain_xml`` separates documents that parse correctly from the few that must be rewritten first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_xml,
    get,
    greatest,
    is_valid_utf8,
    isnotnull,
    length,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from docshred.functions.dates import parse_strict_date
from docshred.functions.text import trim_to_null, trim_whitespace
from docshred.plans.layout import TEXT_FIELD, Element

# XML names cannot start with '#' or '@', so these fields cannot collide with a tag.
CORRUPT_RECORD_FIELD = "#corrupt"
_VALUE_TAG = "#text"
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
    "valueTag": _VALUE_TAG,
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
}

# The two characters that XML forbids but the built-in parser accepts.
_NONCHARACTERS = "\ufffe\uffff"
# XML editions allow different characters in names, so all non-ASCII names are validated by the same parser.
_NON_ASCII_NAME = r"""<(?:[\x00-\x7f&&[^<>"']]++|"[^"<]*+"|'[^'<]*+')*+[^\x00-\x7f]"""

_DECLARATION = r"""<\?xml version=["']1\.0["'](?: encoding=["'](?i:utf-8)["'])?(?: standalone=["']\w+["'])? *+\?>"""
_START_TAG_REST = r"""(?:\s++[^\s=>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*+\s*+>"""
_CHARACTER_DATA = r"[^<]*+(?:<!\[CDATA\[.*?\]\]>[^<]*+)*+"


def _regex_alternation(names: Iterable[str]) -> str:
    return (
        "(?:"
        + ("|".join(re.escape(name) for name in sorted(set(names))) or "(?!)")
        + ")"
    )


def _get_unambiguous_names(name_alias_pairs: set[tuple[str, str | None]]) -> list[str]:
    """Return the names that are unique ignoring case and have no alias."""
    name_counts = Counter(name.lower() for name, _ in name_alias_pairs)
    return [
        name
        for name, alias in name_alias_pairs
        if name_counts[name.lower()] == 1 and not alias
    ]


def is_plain_xml(xml: Column, layout: Element) -> Column:
    """Return true for XML that ``parse_as_arrays`` either parses correctly or rejects as malformed."""
    elements = [element for _, element in layout.walk()]
    tags = {(element.tag, element.alias) for element in elements}
    attributes = {
        (attribute.name, attribute.alias)
        for element in elements
        for attribute in element.attributes
    }
    any_tag, any_attribute = (
        _regex_alternation(name for name, _ in pairs) for pairs in (tags, attributes)
    )
    text_tag = _regex_alternation(element.tag for element in elements if element.text)
    root = re.escape(layout.tag)

    prolog = rf"(?:{_DECLARATION})?(?:\s++|<!--.*?-->)*+(?=<{root}{_START_TAG_REST})"
    trailing_content = rf"{root}(?!>[ \t\r\n]*+\z)"
    tag_case_mismatch = rf"(?!{_regex_alternation(_get_unambiguous_names(tags))}[\s/>])(?iu:{any_tag})[\s/>]"
    markup_inside_text = (
        rf"{text_tag}(?!(?>[^<]*)</){_START_TAG_REST}{_CHARACTER_DATA}<(?!/)"
    )
    attribute_case_mismatch = rf"(?<! {_regex_alternation(_get_unambiguous_names(attributes))}=)(?<=\s=|\s(?iu:{any_attribute})=)"

    # Scan in a single pass without backtracking, running the checks only at '<' and '='.
    safe_patterns = [
        "[^<=]+",
        f"</(?!{trailing_content})",
        f"<(?!/|{markup_inside_text}|{tag_case_mismatch})",
        f"=(?!{attribute_case_mismatch})",
    ]
    has_noncharacters = greatest(
        *(xml.contains(character) for character in _NONCHARACTERS)
    )
    has_unsafe_chars = (length(xml) < octet_length(xml)) & (
        has_noncharacters | xml.rlike(_NON_ASCII_NAME)
    )
    return (
        is_valid_utf8(xml)
        & ~has_unsafe_chars
        & xml.rlike(rf"(?s)\A{prolog}(?:{'|'.join(safe_patterns)})*+\z")
    )


def _build_array_schema(element: Element) -> StructType:
    schema = StructType()
    if element.text or not (element.children or element.attributes):
        schema.add(_VALUE_TAG, StringType())
    for attribute in element.attributes:
        schema.add(f"@{attribute.alias or attribute.name}", StringType())
    for child in element.children:
        schema.add(child.field, ArrayType(_build_array_schema(child)))
    return schema


def parse_as_arrays(xml: Column, layout: Element) -> Column:
    """Parse every element as an array and every value as a string. Malformed XML goes to ``CORRUPT_RECORD_FIELD``."""
    return from_xml(
        xml,
        _build_array_schema(layout).add(CORRUPT_RECORD_FIELD, StringType()),
        _OPTIONS,
    )


def _cast_text(text: Column, value_type: str) -> Column:
    if value_type == "string":
        return trim_to_null(text)
    return (
        parse_strict_date(trim_whitespace(text))
        if value_type == "date"
        else trim_to_null(text).try_cast(value_type)
    )


def to_layout(node: Column, element: Element) -> Column:
    """Convert the result of ``parse_as_arrays`` to ``element.entry_type``.

    Text is trimmed, and becomes null if it is blank or cannot be cast. String attributes are left
    unchanged. If a non-repeated element occurs more than once, the first occurrence is used.
    """
    if element.is_scalar:
        return _cast_text(node[_VALUE_TAG], element.text)
    fields = (
        [_cast_text(node[_VALUE_TAG], element.text).alias(TEXT_FIELD)]
        if element.text
        else []
    )
    for attribute in element.attributes:
        value = node[f"@{attribute.alias or attribute.name}"]
        fields.append(
            (
                value
                if attribute.type == "string"
                else _cast_text(value, attribute.type)
            ).alias(attribute.field)
        )
    fields += [
        _convert_occurrences(node[child.field], child).alias(child.field)
        for child in element.children
    ]
    return struct(*fields)


def _convert_occurrences(nodes: Column, element: Element) -> Column:
    if element.repeated:
        return transform(nodes, lambda node: to_layout(node, element))
    return when(isnotnull(nodes), to_layout(get(nodes, 0), element))
