"""Tests for key generation, flattening and XML rendering with a declared layout."""

import re

import pytest
from pyspark.sql.functions import desc

from docshred import queries
from docshred.functions.flatten import get_leaves
from docshred.operators.parse import parse_documents
from docshred.operators.shred import shred_table, table_schema
from docshred.plans import policy
from docshred.plans.layout import Attribute, Element
from docshred.plans.naming import MAX_NAME_BYTES, unique_names
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan, Table
from docshred.sources.tables import read_requests
from docshred.workspace import create_small_dataframe
from tests import brute_force
from tests.compare import assert_same_rows, final_plan, collect_rows, table

ORDER_LAYOUT = Element(
    "Order",
    attributes=(Attribute("no", "bigint"),),
    children=(
        Element("Buyer", (Element("Name", text="string"),)),
        Element("Seller", (Element("Name", text="string"),)),
        Element(
            "Line",
            (
                Element("Price", text="double"),
                Element("Tag", text="string", repeated=True),
            ),
            repeated=True,
        ),
    ),
)
ORDERS_TABLE = Table("orders", "Order", "order")
LINES_TABLE = Table("lines", "Line", "line", ORDERS_TABLE)


def test_shreds_custom_layout(spark):
    line_xml = "<Line><Price>1.5</Price><Tag>a</Tag><Tag> b </Tag></Line>"
    xml = f"<Order no='7'><Buyer><Name>B</Name></Buyer><Seller><Name>S</Name></Seller>{line_xml}{line_xml}</Order>"
    orders_df = parse_documents(
        create_small_dataframe(spark, [(xml,), (xml,)], "xml string"),
        "xml",
        ORDER_LAYOUT,
    )
    plan = ShredPlan(ORDER_LAYOUT, (ORDERS_TABLE, LINES_TABLE))

    (order,) = shred_table(orders_df, plan, ORDERS_TABLE).collect()
    assert order.asDict() == {
        "PK_order": order.PK_order,
        "Order_no": 7,
        "Name": "B",
        "Seller_Name": "S",
    }
    lines = shred_table(orders_df, plan, LINES_TABLE).collect()
    assert [(row.FK_order, row.Price, row.Tag) for row in lines] == [
        (order.PK_order, 1.5, ["a", "b"])
    ] * 2
    assert len({row.PK_line for row in lines}) == 2


def test_flattening_applies_include_and_exclude_filters():
    name_element = POLICY.element(policy.NAMES)
    assert list(get_leaves(name_element, include=["TaxIdentity", "TaxId"])) == [
        "TaxIdentity_id",
        "TaxId",
        "TaxId_id",
    ]
    assert list(
        get_leaves(name_element, exclude=["TaxIdentity", "CommlName/CommercialName"])
    ) == ["NameInfo_id", "CommlName_id"]


def test_generated_names_are_unique_ignoring_case_and_length_limited():
    names = unique_names(
        {"a": "Alias", "b": "alias", "c": "key", "d": "é" * 300}, reserved=["KEY"]
    )
    assert names["a"] == "Alias"
    assert len({name.lower() for name in names.values()} - {"key"}) == 4
    assert len(names["d"].encode()) <= MAX_NAME_BYTES + 9


@pytest.mark.parametrize(
    "policy_table", POLICY.tables, ids=lambda policy_table: policy_table.tag
)
def test_shredding_produces_declared_schema_without_joins_or_python_udfs(
    spark, odd_dir, policy_table
):
    shredded_df = shred_table(read_requests(spark, odd_dir), POLICY, policy_table)
    assert (
        shredded_df.schema.simpleString()
        == table_schema(POLICY, policy_table).simpleString()
    )
    plan = final_plan(shredded_df)
    assert "Join" not in plan and "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def expected_after_round_trip(value, field=None):
    """Return the nested value expected after an XML round trip."""
    if isinstance(value, dict):
        return {
            name: expected_after_round_trip(member, name)
            for name, member in value.items()
        }
    if isinstance(value, list):
        return [
            expected_after_round_trip(entry) for entry in value if entry is not None
        ] or None
    if isinstance(value, str):
        sanitized = re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", value)
        return sanitized if field == "_id" else brute_force.clean(sanitized)
    return value


def test_rendered_xml_round_trips(spark, data_dir):
    docs = {
        row["request_no"]: row["doc"]
        for row in table(data_dir, "parsed_requests")
        if row["doc"]
    }
    rendered = collect_rows(queries.render_xml(spark, data_dir))
    assert sorted(request_no for request_no, *_ in rendered) == sorted(docs)
    for request_no, xml, element_count, reread_key in rendered:
        root = brute_force.parse(xml)
        assert brute_force.to_typed_value(root) == expected_after_round_trip(
            docs[request_no]
        )
        assert (element_count, reread_key) == (
            len(list(root.walk())),
            brute_force.request_key(root),
        )


def test_keys_do_not_depend_on_partitioning_or_row_order(spark, odd_dir):
    requests_df = read_requests(spark, odd_dir)
    shuffled_df = requests_df.orderBy(desc("request_no")).repartition(7)
    assert_same_rows(
        *(
            shred_table(df, POLICY, policy.TAX_IDENTITIES)
            for df in (requests_df, shuffled_df)
        )
    )
