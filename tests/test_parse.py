"""Tests for XML parsing: the built-in parser with its fallback must match a strict DOM parser on any input."""

import random

from pyspark.sql.functions import avg, col, inline, when

from docshred import queries
from docshred.functions.keys import document_json
from docshred.functions.xml_parse import is_plain_xml
from docshred.jobs.intake import QUARANTINED_MESSAGES, validate_messages
from docshred.operators.parse import parse_documents, parse_elements
from docshred.plans.policy import LAYOUT, POLICY
from docshred.sources.tables import read_messages
from docshred.workspace import create_small_dataframe
from tests import brute_force, odd_data
from tests.compare import assert_same_rows, collect_rows
from tests.odd_data import TAG, request

# Synthetic fragments inserted into valid documents to corrupt them or change how they parse.
MUTATION_FRAGMENTS = [
    *"<>&\"'/= \t\r\n:;!?-]\x00\x0b\x7f\x85é\u2028\ufffe",
    *(
        "<!-- c -->",
        "<!--",
        "--",
        "<![CDATA[ <x> ]]>",
        "<![CDATA[]]>",
        "]]>",
        "<?pi x?>",
        "<?xml version='1.0'?>",
    ),
    *(
        "&amp;",
        "&#32;",
        "&#13;",
        "&#0;",
        "&#xD800;",
        "&nbsp;",
        "<X/>",
        "<X>y</X>",
        "<x:y/>",
        "</X>",
    ),
    *(
        " id='2'",
        " ID='3'",
        " x:id='4'",
        " xmlns='u'",
        " xmlns:x='u'",
        " xml:id='5'",
        " xsi:nil='true'",
        " a=''",
    ),
    *(
        "<RequId>r</RequId>",
        "<Producer/>",
        "<TaxId> </TaxId>",
        "<nameinfo/>",
        "<NameInfo>t</NameInfo>",
        f"<{TAG}/>",
    ),
]


def generate_mutated_documents(count: int) -> list[str]:
    rng, texts = random.Random(7), []
    for _ in range(count):
        text = rng.choice(
            [
                odd_data.FULL_REQUEST,
                odd_data.REFORMATTED_REQUEST,
                rng.choice(odd_data.WELL_FORMED_PAYLOADS),
            ]
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            tag_ends = [
                pos for pos, character in enumerate(text) if character == ">"
            ] or [0]
            pos = rng.choice(
                [
                    rng.randrange(len(text)),
                    rng.choice(tag_ends),
                    rng.choice(tag_ends) + 1,
                ]
            )
            text = (
                text[:pos]
                + rng.choice(MUTATION_FRAGMENTS)
                + text[pos + rng.choice([0, 0, 0, 0, 1]) :]
            )
        texts.append(text)
    return texts


def parse_texts(spark, texts):
    df = create_small_dataframe(spark, list(enumerate(texts)), "number int, xml string")
    return parse_documents(df, "xml", LAYOUT)


def expected_parse_result(text):
    root = brute_force.parse(text)
    if root is None or root.tag != TAG:
        return None, "wrong_root" if root else "malformed"
    return brute_force.doc_json(brute_force.to_typed_value(root)), None


def test_parsing_matches_strict_parser_on_mutated_documents(spark):
    texts = generate_mutated_documents(6000)
    doc = col("doc")
    actual = parse_texts(spark, texts).select(
        "xml", when(doc.isNotNull(), document_json(doc, POLICY)), "fault"
    )
    expected = [(text, *expected_parse_result(text)) for text in texts]
    assert 1000 < sum(fault is None for *_, fault in expected) < 5000
    assert_same_rows(actual, expected)


def test_typed_and_untyped_parsers_agree_on_well_formed_names(spark):
    templates = ["<a{}/>", "<{}/>", "<a b='>' c{}=''/>", "<?p{} x?>", "<a b='{}'/>"]
    texts = [
        request(template.format(letter))
        for template in templates
        for letter in "é漢\u0221\u2070\U00020bb7"
    ]
    typed = parse_texts(spark, texts).filter("fault IS NULL").select("xml")
    assert 0 < typed.count() < len(texts)
    assert_same_rows(
        typed, parse_elements(parse_texts(spark, texts), "xml").select("xml")
    )


def test_nearly_all_sample_messages_use_jvm_parser(spark, sample_dir):
    jvm_ratio = (
        read_messages(spark, sample_dir)
        .agg(avg(is_plain_xml(col("payload"), LAYOUT).cast("int")))
        .first()[0]
    )
    assert jvm_ratio > 0.97


def test_parses_documents_exceeding_built_in_parser_limits(spark):
    edge_cases = [
        *("<Ext>" * depth + "</Ext>" * depth for depth in (990, 3900, 20_000)),
        "<Ext" + "".join(f" a{i}=''" for i in range(2000)) + "/>",
        f"<Ext note='{'x' * 600_000}'/>",
    ]
    texts = [request(fragment + "<RequId>read</RequId>") for fragment in edge_cases]
    assert collect_rows(parse_texts(spark, texts).select("doc.RequId")) == [
        ("read",)
    ] * len(texts)


def test_ignores_external_entities_and_rejects_entity_bombs(spark, tmp_path):
    # Both payloads (XXE and billion laughs) are synthetic.
    (tmp_path / "private.txt").write_text("private")
    xxe_doctype = (
        f'<!DOCTYPE {TAG} [<!ENTITY e SYSTEM "{(tmp_path / "private.txt").as_uri()}">]>'
    )
    nested_entities = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(10)
    )
    entity_bomb = f'<!DOCTYPE {TAG} [<!ENTITY e0 "ha">{nested_entities}]>' + request(
        "<RequId>&e10;</RequId>"
    )
    actual = parse_texts(
        spark, [xxe_doctype + request("<RequId>&e;</RequId>"), entity_bomb]
    ).select("number", "doc.RequId", "fault")
    assert_same_rows(actual, [(0, None, None), (1, None, "malformed")])


def test_invalid_utf8_does_not_fail_tasks(spark):
    df = create_small_dataframe(
        spark, [("<a>é</a>".encode("latin-1"),)], "raw binary"
    ).select(col("raw").cast("string"))
    assert parse_elements(df, "raw").isEmpty()
    assert collect_rows(parse_documents(df, "raw", LAYOUT).select("fault")) == [
        ("malformed",)
    ]


def test_parsed_elements_include_hierarchy_metadata(spark):
    df = create_small_dataframe(
        spark,
        [("<a>x<b k='1'><c/></b>y<b><c/><c/></b></a>",), ("<a>",), (None,)],
        "xml string",
    )
    elements = parse_elements(df, "xml").select(inline("elements")).collect()
    assert [
        (e.path, e.parent, e.path_index, e.repeat, e.descendants, e.attributes, e.text)
        for e in elements
    ] == [
        ("a", None, 0, False, 5, {}, "xy"),
        ("a/b", 0, 0, False, 1, {"k": "1"}, None),
        ("a/b/c", 1, 0, False, 0, {}, None),
        ("a/b", 0, 1, True, 2, {}, None),
        ("a/b/c", 3, 1, False, 0, {}, None),
        ("a/b/c", 3, 2, True, 0, {}, None),
    ]


def test_diagnoses_exactly_the_malformed_messages(spark, data_dir):
    statuses = brute_force.quarantine_bad_messages(data_dir)
    malformed = [
        (message_id, sender_id)
        for message_id, sender_id, status, *_ in statuses
        if status == "malformed"
    ]
    assert_same_rows(
        queries.diagnose_malformed_messages(spark, data_dir).select(
            "message_id", "sender_id"
        ),
        malformed,
    )


def test_diagnostics_report_error_location(spark, tmp_path):
    messages = [(1, 9, "<a>\r\n<b>é</c></a>"), (2, None, "<a>")]
    df = create_small_dataframe(
        spark, messages, "message_id bigint, sender_id bigint, payload string"
    )
    expected = [
        (1, 9, "mismatched tag", 2, 7, "<b>é</c></a>"),
        (2, None, "no element found", 1, 4, "<a>"),
    ]
    quarantine = validate_messages(df, str(tmp_path))[QUARANTINED_MESSAGES]
    assert_same_rows(
        quarantine.select(
            "message_id", "sender_id", "problem", "line", "column", "context"
        ),
        expected,
    )
