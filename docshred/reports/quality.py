"""Data quality reports for the nested requests. Each report takes the ``parsed_requests`` DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    inline,
    isnull,
    length,
    lit,
    lpad,
    regexp_replace,
    size,
    struct,
    when,
)

from docshred.functions.arrays import (
    bind,
    count_where,
    flat_map,
    group_by_field,
    filter_non_null,
)
from docshred.functions.requests import (
    agency_code,
    commercial_name,
    name_list,
    extract_tagged_texts,
    tax_number,
)
from docshred.functions.text import has_text
from docshred.operators.shred import with_document_key
from docshred.plans.layout import Element
from docshred.plans.policy import LAYOUT, POLICY

CODE_TAGS = ("AgencyId", "InsurerId", "ContractNumber", "ProducerSubCode", "TaxId")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Count required-field violations per request and rule. Valid requests produce no rows."""
    doc = col("doc")
    producers = col("producers")
    names = col("names")

    def flag_violation(condition: Column) -> Column:
        return (doc.isNotNull() & condition).cast("int")

    rules = {
        "no_doc": doc.isNull().cast("int"),
        "no_requ_id": flag_violation(~has_text("doc.RequId")),
        "no_request_date": flag_violation(isnull("doc.TransactionRequestDt._VALUE")),
        "no_effective_date": flag_violation(
            isnull("doc.TransactionEffectiveDt._VALUE")
        ),
        "no_producer": flag_violation(size(producers) == 0),
        "no_item_ids": count_where(
            producers, lambda producer: producer["ItemIdInfo"].isNull()
        ),
        "no_agency": count_where(
            producers,
            lambda producer: producer["ItemIdInfo"].isNotNull()
            & agency_code(producer).isNull(),
        ),
        "no_party": count_where(
            producers, lambda producer: producer["GeneralPartyInfo"].isNull()
        ),
        "no_name_id": count_where(names, lambda name: ~has_text(name["_id"])),
        "no_name_text": count_where(names, lambda name: commercial_name(name).isNull()),
        "no_tax_number": count_where(
            names,
            lambda name: name["TaxIdentity"].isNotNull() & tax_number(name).isNull(),
        ),
    }
    rule_results = [
        struct(lit(rule).alias("rule"), count.cast("bigint").alias("violations"))
        for rule, count in rules.items()
    ]
    return (
        requests.withColumn("producers", filter_non_null("doc.Producer"))
        .withColumn("names", filter_non_null(flat_map(producers, name_list)))
        .select("request_no", inline(array(*rule_results)))
        .filter(col("violations") > 0)
    )


def _element_id_occurrences(
    entry: Column, element: Element, parent_path: Column
) -> Column:
    """Return the ``id`` and ``tag`` of each descendant, plus the containing ``list`` for repeated elements."""

    def collect_child_ids(child: Element) -> Column:
        path = concat(parent_path, lit(child.tag))

        def collect_ids(item: Column, position: Column) -> Column:
            list_path = when(lit(child.repeated), path)
            current = array(
                struct(
                    item["_id"].alias("id"),
                    lit(child.tag).alias("tag"),
                    list_path.alias("list"),
                )
            )
            if not child.children:
                return current
            return concat(
                current,
                _element_id_occurrences(
                    item, child, concat(path, position.cast("string"))
                ),
            )

        return (
            flat_map(entry[child.tag], collect_ids)
            if child.repeated
            else collect_ids(entry[child.tag], lit(0))
        )

    return concat(
        *(collect_child_ids(child) for child in element.children if child.attributes)
    )


def repeated_element_ids(requests: DataFrame) -> DataFrame:
    """Find duplicate element ids within each request, which make matching by id ambiguous."""
    id_occurrences = F.filter(
        _element_id_occurrences(col("doc"), LAYOUT, lit("")),
        lambda item: item["id"] != "",
    )
    duplicates = col("same")
    list_paths = filter_non_null("same.list")

    def find_duplicates(occurrences: Column) -> Column:
        has_duplicates = size(array_distinct(occurrences["id"])) < size(occurrences)
        return when(
            has_duplicates,
            F.filter(group_by_field(occurrences, "id"), lambda group: size(group) > 1),
        )

    return requests.select(
        "request_no", explode(bind(id_occurrences, find_duplicates)).alias("same")
    ).select(
        "request_no",
        duplicates[0]["id"].alias("element_id"),
        size(duplicates).cast("bigint").alias("uses"),
        array_join(array_distinct(duplicates["tag"]), ",").alias("tags"),
        (size(array_distinct(list_paths)) < size(list_paths)).alias("among_siblings"),
    )


def leading_zero_loss(requests: DataFrame) -> DataFrame:
    """Find all-digit codes that would lose leading zeros or collide with other codes if cast to a numeric type."""
    value = col("value")
    as_number = col("as_number")
    return (
        requests.select(inline(extract_tagged_texts(col("doc"), CODE_TAGS)))
        .filter(value.rlike(r"\A[0-9]+\z"))
        .groupBy("field", "value")
        .count()
        .withColumn("as_number", regexp_replace(value, r"\A0+(?=[0-9])", ""))
        .groupBy("field", "as_number")
        .agg(
            F.sum("count").alias("occurrences"),
            F.sum(when(value != as_number, col("count"))).alias("altered"),
            F.count("*").alias("spellings"),
            lpad(as_number, F.max(length(value)), "0").alias("longest_spelling"),
        )
        .filter(col("altered") > 0)
    )


def _child_counts(entry: Column, element: Element) -> Column:
    """Recursively count the non-leaf ``children`` per ``child_tag`` for an entry and its descendants."""

    def count_children(child: Element) -> Column:
        entries = filter_non_null(
            entry[child.tag] if child.repeated else array(entry[child.tag])
        )
        direct_count = array(
            struct(lit(child.tag).alias("child_tag"), size(entries).alias("children"))
        )
        if not any(grandchild.children for grandchild in child.children):
            return direct_count
        return concat(
            direct_count, flat_map(entries, lambda item: _child_counts(item, child))
        )

    return concat(
        *(count_children(child) for child in element.children if child.children)
    )


def fanout_profile(requests: DataFrame) -> DataFrame:
    """Compute the distribution of children per parent for each tag, over the deduplicated requests."""
    return (
        with_document_key(requests, POLICY)
        .select("doc_key", _child_counts(col("doc"), LAYOUT).alias("counts"))
        .distinct()
        .select(inline("counts"))
        .groupBy("child_tag", "children")
        .agg(F.count("*").alias("parents"), F.sum("children").alias("child_rows"))
    )
