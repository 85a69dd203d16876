"""Field accessors for nested policy requests. Values are trimmed and blanks become null."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, struct, transform

from docshred.functions.arrays import flat_map, filter_non_null
from docshred.functions.text import trim_to_null
from docshred.plans.layout import TEXT_FIELD, Element
from docshred.plans.policy import LAYOUT


def text_at(node: Column, *tags: str) -> Column:
    """Return the text of the leaf at the path given by ``tags``."""
    for tag in tags:
        node = node[tag]
    return trim_to_null(node[TEXT_FIELD])


def agency_code(producer: Column) -> Column:
    return text_at(producer, "ItemIdInfo", "AgencyId")


def insurer_code(producer: Column) -> Column:
    return text_at(producer, "ItemIdInfo", "InsurerId")


def name_list(producer: Column) -> Column:
    return producer["GeneralPartyInfo"]["NameInfo"]


def commercial_name(name: Column) -> Column:
    return text_at(name, "CommlName", "CommercialName")


def tax_number(name: Column) -> Column:
    return text_at(name, "TaxIdentity", "TaxId")


def extract_texts(doc: Column, tag: str) -> Column:
    """Return all non-blank text values of a tag in a request, in document order."""
    path = next(path for path, element in LAYOUT.walk() if element.tag == tag)

    def collect_texts(node: Column, element: Element, steps: list[str]) -> Column:
        if not steps:
            return array(trim_to_null(node if element.is_scalar else node[TEXT_FIELD]))
        child = element.child(steps[0])
        if child.repeated:
            return flat_map(
                node[child.tag], lambda item: collect_texts(item, child, steps[1:])
            )
        return collect_texts(node[child.tag], child, steps[1:])

    return filter_non_null(collect_texts(doc, LAYOUT, path.split("/")[1:]))


def extract_tagged_texts(doc: Column, tags: Collection[str]) -> Column:
    """Apply ``extract_texts`` to each tag and return a single array of ``(field, value)`` structs."""

    def label_texts(tag: str) -> Column:
        return transform(
            extract_texts(doc, tag),
            lambda text: struct(lit(tag).alias("field"), text.alias("value")),
        )

    return concat(*(label_texts(tag) for tag in tags))
