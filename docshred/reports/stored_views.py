"""Denormalized views over the stored tables. Each takes the eight DataFrames keyed by table name.

Join inputs are deduplicated or reduced to one row per key before every join to avoid
unintended fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from docshred.functions.keys import document_json
from docshred.functions.text import ascii_upper, trim_to_null
from docshred.operators.relate import min_row_per_key, lookup_join, union_all
from docshred.plans import stored
from docshred.plans.layout import Element
from docshred.plans.policy import POLICY
from docshred.plans.stored import StoredTable

_COUNTED_TABLES = {
    "producers": stored.PRODUCERS,
    "parties": stored.PARTIES,
    "names": stored.NAMES,
    "tax_ids": stored.TAX_IDS,
    "contracts": stored.CONTRACTS,
}


def _distinct(
    tables: Mapping[str, DataFrame], table: StoredTable, *columns: Column | str
) -> DataFrame:
    return tables[table.name].select(*columns).distinct()


def _request_headers(tables: Mapping[str, DataFrame]) -> DataFrame:
    headers = tables[stored.REQUESTS.name].select(
        "request_key", "requ_id", "request_dt", "effective_dt"
    )
    return headers.dropDuplicates(["request_key"])


def contracts_with_requests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Inner join contracts to their requests, adding the request id and dates."""
    contracts = _distinct(
        tables,
        stored.CONTRACTS,
        "contract_key",
        "request_key",
        "contract_number",
        "sub_code",
    )
    return lookup_join(contracts, _request_headers(tables), "request_key")


def name_details(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join names to their commercial names and any tax identities on ``request_key`` and ``name_key``."""
    join_keys = ["request_key", "name_key"]
    names = _distinct(tables, stored.NAMES, *join_keys, "name_id")
    commercial_names = _distinct(
        tables, stored.COMMERCIAL_NAMES, *join_keys, "comml_key", "commercial_name"
    )
    tax_ids = _distinct(
        tables, stored.TAX_IDS, *join_keys, "tax_key", "tax_type", "tax_number"
    )
    return lookup_join(
        lookup_join(names, commercial_names, join_keys), tax_ids, join_keys, "left"
    )


def contract_roster(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize contracts by agency and insurer, with their first and last effective dates."""
    codes = _distinct(
        tables,
        stored.ITEM_IDS,
        "producer_key",
        trim_to_null("agency_code").alias("agency_code"),
        coalesce(trim_to_null("insurer_code"), lit("unknown")).alias("insurer_code"),
    ).filter(col("agency_code").isNotNull())
    contracts = _distinct(
        tables,
        stored.CONTRACTS,
        "producer_key",
        "request_key",
        ascii_upper(trim_to_null("contract_number")).alias("contract_number"),
        trim_to_null("sub_code").alias("sub_code"),
    ).filter(col("contract_number").isNotNull())
    with_dates = lookup_join(
        contracts,
        _distinct(tables, stored.REQUESTS, "request_key", "effective_dt"),
        "request_key",
        "left",
    )
    return (
        lookup_join(with_dates, codes, "producer_key")
        .groupBy("agency_code", "insurer_code", "contract_number")
        .agg(
            count_distinct("request_key").alias("requests"),
            count_distinct("sub_code").alias("sub_codes"),
            F.min("effective_dt").alias("first_effective"),
            F.max("effective_dt").alias("last_effective"),
        )
    )


def request_wide_view(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per request with its child row counts, first agency and insurer codes, and commercial names."""
    child_keys = union_all(
        tables[table.name].select(
            "request_key", lit(kind).alias("kind"), col(table.key).alias("member")
        )
        for kind, table in _COUNTED_TABLES.items()
    )
    counts = (
        child_keys.distinct()
        .groupBy("request_key")
        .agg(*(count_if(col("kind") == k).alias(k) for k in _COUNTED_TABLES))
    )
    item_ids = tables[stored.ITEM_IDS.name].select(
        "request_key", "item_key", "agency_code", "insurer_code"
    )
    names = (
        _distinct(
            tables,
            stored.COMMERCIAL_NAMES,
            "request_key",
            trim_to_null("commercial_name").alias("name"),
        )
        .filter(col("name").isNotNull())
        .groupBy("request_key")
        .agg(
            array_join(sort_array(collect_list("name")), " | ").alias(
                "commercial_names"
            )
        )
    )
    headers = _request_headers(tables)
    return (
        headers.join(counts, "request_key", "left")
        .join(min_row_per_key(item_ids, ["request_key"]), "request_key", "left")
        .join(names, "request_key", "left")
        .select(
            *headers.columns,
            *(coalesce(kind, lit(0)).alias(kind) for kind in _COUNTED_TABLES),
            trim_to_null("agency_code").alias("agency_code"),
            trim_to_null("insurer_code").alias("insurer_code"),
            "commercial_names",
        )
    )


def _leaf(element: Element, value_cols: Iterator[str]) -> Column:
    if element.is_scalar:
        return col(next(value_cols))
    columns = {field: col(next(value_cols)) for field in element.entry_type.names}
    has_value = greatest(*(column.isNotNull() for column in columns.values()))
    return when(
        has_value, struct(*(column.alias(field) for field, column in columns.items()))
    )


def _nest_table(tables: Mapping[str, DataFrame], table: StoredTable) -> DataFrame:
    """Nest a table into one struct or array of structs per parent key, in a column named after the element's tag."""
    element = POLICY.element(table.source)
    parent_key = table.parent.key if table.parent else table.key
    df = min_row_per_key(
        tables[table.name].select(table.columns),
        [table.key if element.repeated else parent_key],
    )
    for child_table in table.children:
        df = df.join(_nest_table(tables, child_table), table.key, "left")

    value_cols = iter(table.values)
    fields = [
        col(next(value_cols)).alias(attribute.field) for attribute in element.attributes
    ]
    for child in element.children:
        fields.append(
            (col(child.tag) if child.children else _leaf(child, value_cols)).alias(
                child.tag
            )
        )
    if not element.repeated:
        return df.select(parent_key, struct(*fields).alias(element.tag))
    sorted_entries = sort_array(
        collect_list(struct(table.key, struct(*fields).alias("entry")))
    )
    return df.groupBy(parent_key).agg(sorted_entries["entry"].alias(element.tag))


def rebuild_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild one nested ``doc`` per request from the shredded tables, also serialized as ``doc_json``.

    Tables are nested bottom-up on direct parent keys, so every join is one-to-one and each group is
    bounded by the size of its document. Arrays are sorted by key. If a non-repeated child has multiple
    rows, the first in sort order is kept.
    """
    doc = col(POLICY.root.tag)
    return _nest_table(tables, stored.REQUESTS).select(
        "request_key", doc.alias("doc"), document_json(doc, POLICY).alias("doc_json")
    )
