"""Extracts and history reports for the nested requests. Each takes the ``parsed_requests`` DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    map_from_entries,
    map_zip_with,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

from docshred.functions.arrays import (
    count_where,
    flat_map,
    evaluate_once,
    filter_non_null,
    summarize_by_field,
)
from docshred.functions.elements import cell
from docshred.functions.flatten import flatten_subtree
from docshred.functions.keys import content_key, document_key
from docshred.functions.requests import (
    agency_code,
    commercial_name,
    name_list,
    tax_number,
    text_at,
)
from docshred.functions.text import trim_to_null
from docshred.functions.xml_render import render_document
from docshred.operators.balance import scan_parallelism, ensure_min_partitions
from docshred.operators.parse import parse_documents
from docshred.operators.sequence import with_previous
from docshred.operators.unnest import explode_names, explode_producers
from docshred.plans.layout import TEXT_FIELD, Element
from docshred.plans.policy import LAYOUT, NAMES, POLICY, PRODUCERS

PAIRS_PER_SLICE = 10_000


def render_xml(requests: DataFrame) -> DataFrame:
    """Serialize each request to XML, with its element count and its document key after reparsing."""
    rendered = ensure_min_partitions(requests.filter(col("doc").isNotNull())).select(
        "request_no", render_document(col("doc"), LAYOUT).alias("xml")
    )
    return parse_documents(rendered, "xml", LAYOUT).select(
        "request_no",
        "xml",
        regexp_count("xml", lit("</")).alias("element_count"),
        document_key(col("doc"), POLICY).alias("reread_key"),
    )


def flat_name_extract(requests: DataFrame) -> DataFrame:
    """Denormalize each NameInfo and its ancestors' non-repeated fields into one row, for consumers that cannot join."""
    producer = POLICY.element(PRODUCERS)
    name = POLICY.element(NAMES)
    return explode_names(explode_producers(requests)).select(
        "request_no",
        "producer_pos",
        "name_pos",
        *flatten_subtree(col("doc"), LAYOUT, exclude=["Producer"]),
        *flatten_subtree(
            col("producer"),
            producer,
            exclude=["GeneralPartyInfo/NameInfo", "ProducerInfo"],
        ),
        *flatten_subtree(col("name"), name),
    )


def first_tax_identity_per_id(requests: DataFrame) -> DataFrame:
    """Keep the first tax identity in document order per request and NameInfo id, and count those dropped.

    Ids such as ``N5`` recur in every request, so deduplication is scoped to a single request.
    """

    def extract_identities(producer: Column, producer_pos: Column) -> Column:
        def build_identity(name: Column, name_pos: Column) -> Column:
            fields = struct(
                name["_id"].alias("name_id"),
                producer_pos.alias("producer_pos"),
                name_pos.alias("name_pos"),
                text_at(name, "TaxIdentity", "TaxIdTypeCd").alias("tax_type"),
                tax_number(name).alias("tax_number"),
            )
            return when(name["TaxIdentity"].isNotNull(), fields)

        return filter_non_null(transform(name_list(producer), build_identity))

    identity_groups = summarize_by_field(
        flat_map("doc.Producer", extract_identities), "name_id"
    )
    return requests.select("request_no", inline(identity_groups)).select(
        "request_no",
        *(
            f"least.{name}"
            for name in (
                "producer_pos",
                "name_pos",
                "name_id",
                "tax_type",
                "tax_number",
            )
        ),
        (col("size") - 1).alias("dropped"),
    )


def names_with_siblings(requests: DataFrame) -> DataFrame:
    """Return each NameInfo with all ids and tax numbers in its array, as position-aligned comma-separated lists."""
    siblings = filter_non_null(name_list(col("producer")))
    summary = struct(
        siblings["_id"].alias("ids"),
        array_join(siblings["_id"], ",", "").alias("sibling_ids"),
        array_join(transform(siblings, tax_number), ",", "").alias(
            "sibling_tax_numbers"
        ),
    )
    name_id = col("name._id")
    return explode_names(
        explode_producers(requests).select("*", evaluate_once(summary).alias("list"))
    ).select(
        "request_no",
        "producer_pos",
        "name_pos",
        name_id.alias("name_id"),
        size("list.ids").alias("sibling_count"),
        "list.sibling_ids",
        "list.sibling_tax_numbers",
        count_where(col("list.ids"), lambda sibling_id: sibling_id == name_id).alias(
            "same_id_count"
        ),
    )


def name_contract_pairs(
    requests: DataFrame, pairs_per_slice: int = PAIRS_PER_SLICE
) -> DataFrame:
    """Return the Cartesian product of names and contracts within each Producer.

    One Producer with two large arrays can dominate the output. To limit skew, only the needed fields are kept and the
    names are split into slices of about ``pairs_per_slice`` output rows, which are repartitioned before exploding.
    """

    def build_name(entry: Column, position: Column) -> Column:
        values = struct(
            position.alias("name_pos"), commercial_name(entry).alias("commercial_name")
        )
        return when(entry.isNotNull(), values)

    def build_contract(entry: Column, position: Column) -> Column:
        number = text_at(entry, "ContractNumber")
        sub_code = text_at(entry, "ProducerSubCode")
        values = struct(
            position.alias("info_pos"),
            number.alias("contract_number"),
            sub_code.alias("sub_code"),
        )
        return when(entry.isNotNull(), values)

    arrays = struct(
        filter_non_null(transform(name_list(col("producer")), build_name)).alias(
            "names"
        ),
        filter_non_null(transform("producer.ProducerInfo", build_contract)).alias(
            "contracts"
        ),
    )
    key_cols = ["request_no", "producer_pos"]
    names_per_slice = ceil(pairs_per_slice / size("contracts")).cast("int")
    return (
        explode_producers(requests)
        .select(*key_cols, inline(array(arrays)))
        .filter(least(size("names"), size("contracts")) > 0)
        .withColumn("start", explode(sequence(lit(1), size("names"), names_per_slice)))
        .withColumn("names", F.slice("names", col("start"), names_per_slice))
        .repartition(scan_parallelism(requests), *key_cols, "start")
        .select(*key_cols, "contracts", inline("names"))
        .select(*key_cols, "name_pos", "commercial_name", inline("contracts"))
        .select(
            *key_cols,
            "name_pos",
            "info_pos",
            "commercial_name",
            "contract_number",
            "sub_code",
        )
    )


def distinct_producers(requests: DataFrame) -> DataFrame:
    """Deduplicate Producer elements by content hash, with occurrence counts and first and last received times."""

    def build_summary(producer: Column) -> Column:
        return struct(
            content_key(producer).alias("content_key"),
            agency_code(producer).alias("agency_code"),
        )

    summaries = transform(filter_non_null("doc.Producer"), build_summary)
    return (
        requests.select(
            "received_at", inline(summarize_by_field(summaries, "content_key"))
        )
        .groupBy("least.content_key", "least.agency_code")
        .agg(
            F.sum("size").alias("uses"),
            count("*").alias("requests"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def _leaf_cells(entry: Column, children: tuple[Element, ...], prefix: Column) -> Column:
    """Flatten an entry's leaves into (path, text) pairs. Paths include array indices."""

    def flatten_child(child: Element) -> Column:
        value = entry[child.tag]
        path = concat(prefix, lit(child.tag))
        if child.text:
            return array(cell(path, trim_to_null(value[TEXT_FIELD].cast("string"))))
        if not child.repeated:
            return _leaf_cells(value, child.children, concat(path, lit("/")))

        def flatten_item(item: Column, position: Column) -> Column:
            return _leaf_cells(
                item,
                child.children,
                concat(path, lit("["), position.cast("string"), lit("]/")),
            )

        return flat_map(value, flatten_item)

    return concat(*(flatten_child(child) for child in children))


def revision_diff(requests: DataFrame) -> DataFrame:
    """Return the leaf values added, removed or changed between consecutive versions of a request.

    Versions are paired using only ids and timestamps. Documents are then joined on the unique ``request_no``,
    so a RequId shared by many senders (a hot key) never shuffles all of its documents to one task.
    """
    versions = requests.select(
        trim_to_null("doc.RequId").alias("requ_id"), "received_at", "request_no"
    )
    version_pairs = (
        with_previous(
            versions.filter(col("requ_id").isNotNull()),
            "requ_id",
            ["received_at", "request_no"],
        )
        .filter(col("previous").isNotNull())
        .select(
            "request_no",
            "requ_id",
            col("previous.request_no").alias("previous_request_no"),
        )
    )
    is_new_version = col("version_no") == col("request_no")
    doc_pairs = (
        version_pairs.withColumn(
            "version_no", explode(array("previous_request_no", "request_no"))
        )
        .join(
            requests.select(col("request_no").alias("version_no"), "doc"), "version_no"
        )
        .groupBy(*version_pairs.columns)
        .agg(
            first(when(~is_new_version, col("doc")), ignorenulls=True).alias("old"),
            first(when(is_new_version, col("doc")), ignorenulls=True).alias("new"),
        )
    )
    diff_elements = tuple(child for child in LAYOUT.children if child.tag != "RequId")
    before, after = (
        map_from_entries(_leaf_cells(col(side), diff_elements, lit("")))
        for side in ("old", "new")
    )
    leaves = map_zip_with(
        before, after, lambda _, old, new: struct(old.alias("old"), new.alias("new"))
    )
    old, new = col("leaf.old"), col("leaf.new")
    return (
        doc_pairs.select(
            *version_pairs.columns, explode(leaves).alias("leaf_path", "leaf")
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "request_no",
            "leaf_path",
            "requ_id",
            "previous_request_no",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
    )
