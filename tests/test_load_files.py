"""Tests for the main job, which loads XML files into eight related tables."""

import json
import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from docshred import queries
from docshred.jobs.infer_schema import (
    SCHEMA_FILE,
    load_with_inferred_schema,
    propose_message_schema,
)
from docshred.jobs.load_files import (
    DOCUMENT_SOURCES,
    REJECTED_DOCUMENTS,
    WITHDRAWN_FILES,
    load_xml_files,
)
from docshred.jobs.withdraw import read_sources, withdraw_files
from docshred.operators.shred import union_table_rows
from docshred.plans import policy
from docshred.plans.policy import POLICY
from docshred.sinks.parquet import WriteError
from docshred.sources.tables import read_messages, read_tables
from tests import brute_force, odd_data
from tests.compare import (
    assert_same_rows,
    parquet_file_mtimes,
    collect_rows,
    table,
    written_rows,
)
from tests.odd_data import FULL_REQUEST, REFORMATTED_REQUEST, request, write_xml_folder


def values(folder, policy_table):
    rows = written_rows(folder / policy_table.name)
    return [
        tuple(
            value for name, value in row.items() if name not in policy_table.key_columns
        )
        for row in rows
    ]


def test_load_matches_brute_force_and_rejects_malformed_documents(
    spark, data_dir, tmp_path
):
    source = odd_data.write_xml_files(tmp_path / "in", table(data_dir, "message_files"))
    tables = load_xml_files(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        union_table_rows(tables, POLICY), brute_force.shred_files_to_tables(data_dir)
    )
    malformed = [
        (position, xml)
        for _, position, xml, is_valid in brute_force.split_message_files(data_dir)
        if not is_valid
    ]
    assert_same_rows(tables[REJECTED_DOCUMENTS].select("position", "xml"), malformed)


def test_single_request_overwrites_previous_load_with_expected_rows(
    spark, odd_files, tmp_path, caplog
):
    output = tmp_path / "out"
    load_xml_files(spark, odd_files, str(output))
    with caplog.at_level(logging.INFO, "docshred"):
        load_xml_files(
            spark,
            write_xml_folder(tmp_path / "in", FULL_REQUEST, REFORMATTED_REQUEST),
            str(output),
        )

    expected = {
        policy.REQUESTS: [("Q-1", date(2025, 3, 2), "d1", date(2025, 3, 9), "d2")],
        policy.PRODUCERS: [("p",)],
        policy.ITEM_IDS: [("i", "0042", "i1", "09", "i2")],
        policy.PARTIES: [("g",)],
        policy.NAMES: [("n1",), ("n2",)],
        policy.COMMERCIAL_NAMES: [
            ("c1", "Postal: Fen & Moor", "m1"),
            ("c2", "Invoice: Fen", "m2"),
        ],
        policy.TAX_IDENTITIES: [("t", "CORP", "t1", "00-0000001", "")],
        policy.PRODUCER_INFOS: [
            ("k1", "A01", "k2", "007", None),
            ("k2", "b02", "k3", None, None),
        ],
    }
    for policy_table, expected_rows in expected.items():
        assert_same_rows(values(output, policy_table), expected_rows)
        assert f"saved {policy_table.name} to" in caplog.text
    footers = [pq.read_metadata(path) for path in parquet_file_mtimes(output)]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def normalize_for_flat_tables(value):
    """Normalize what flat tables do not preserve: list order, and whether a leaf or CommlName was missing or empty."""
    if isinstance(value, list):
        return sorted(json.dumps(normalize_for_flat_tables(entry)) for entry in value)
    if isinstance(value, dict):
        sections = brute_force.CHILD_TAGS.keys() - {"CommlName"}
        return {
            tag: normalize_for_flat_tables(child)
            for tag, child in value.items()
            if child != {} or tag in sections
        }
    return value


def test_documents_rebuilt_from_tables_match_originals(
    spark, odd_dir, odd_files, tmp_path
):
    load_xml_files(spark, odd_files, str(tmp_path))
    rebuilt = [
        json.loads(row.doc_json)
        for row in queries.rebuild_documents(spark, str(tmp_path)).collect()
    ]
    originals = {
        brute_force.doc_json(brute_force.to_typed_value(root))
        for *_, root in brute_force.read_uploaded_documents(odd_dir)
    }
    assert normalize_for_flat_tables(rebuilt) == normalize_for_flat_tables(
        [json.loads(text) for text in originals]
    )


def test_write_error_includes_table_name(spark, odd_files, tmp_path):
    (tmp_path / "blocked").write_text("a file where the output folder should be")
    with pytest.raises(WriteError, match=policy.REQUESTS.name):
        load_xml_files(spark, odd_files, str(tmp_path / "blocked"))


def test_rejects_output_path_inside_source(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the source"):
        load_xml_files(spark, str(tmp_path), str(tmp_path / "out"))


def test_inferred_schema_preserves_leading_zeros_and_adds_undeclared_fields(
    spark, tmp_path
):
    extended = FULL_REQUEST.replace(
        "</Producer>", "<Rank>3</Rank></Producer><Remark>a</Remark><Remark>b</Remark>"
    )
    source = write_xml_folder(
        tmp_path / "in", extended + request("<RequId>cut"), extended
    )
    tables = load_with_inferred_schema(spark, source, str(tmp_path / "out"))

    assert collect_rows(
        tables[policy.REQUESTS.name].select("Remark", "TransactionRequestDt")
    ) == [(["a", "b"], date(2025, 3, 2))]
    assert collect_rows(tables[policy.PRODUCERS.name].select("Rank")) == [(3,)]
    assert collect_rows(tables[policy.ITEM_IDS.name].select("AgencyId")) == [("0042",)]
    schema = StructType.fromJson(
        json.loads((tmp_path / "out" / SCHEMA_FILE).read_text())
    )
    assert schema["Producer"].dataType["Rank"].dataType.simpleString() == "bigint"


def test_inferred_schema_preserves_name_variants_empty_sections_and_exact_numbers(
    spark, tmp_path
):
    bodies = [
        "<Remark>a</Remark>",
        "<remark>a</remark>",
        "<remark>b</remark>",
        "<Fee>1.10</Fee>",
        "<Fee>1.1</Fee>",
    ]
    bodies += ["<PRODUCER id='1' ID='2'><_id>3</_id><_VALUE>4</_VALUE></PRODUCER>"]
    party = "<GeneralPartyInfo><NameInfo><TaxIdentity/></NameInfo></GeneralPartyInfo>"
    bodies += [f"<Producer><ItemIdInfo/>{party}<ProducerInfo/></Producer>"]
    source = write_xml_folder(tmp_path / "in", *map(request, bodies))
    tables = load_with_inferred_schema(spark, source, str(tmp_path / "out"))

    non_null_values = [
        [str(value) for value in row[1:] if value is not None]
        for row in collect_rows(tables[policy.REQUESTS.name])
    ]
    assert sorted(map(sorted, non_null_values)) == [
        [],
        ["1", "2", "3", "4"],
        ["1.1"],
        ["1.10"],
        ["a"],
        ["a"],
        ["b"],
    ]
    assert all(tables[spec.name].count() == 1 for spec in POLICY.tables[1:])


def test_keys_are_encoding_independent_and_undecodable_documents_are_rejected(
    spark, tmp_path
):
    content = request("<RequId>Müller</RequId>") + request("<RequId>Möller</RequId>")
    source = tmp_path / "in"
    source.mkdir()
    (source / "wide").write_bytes(content.encode("utf-16"))
    (source / "latin").write_bytes(
        f"<?xml version='1.0' encoding='iso-8859-1'?>{content}".encode("latin-1")
    )
    (source / "undeclared").write_bytes(
        (content + request("<RequId>Moor</RequId>")).encode("latin-1")
    )
    tables = load_xml_files(
        spark, str(source), str(tmp_path / "out"), record_sources=True
    )

    assert_same_rows(
        tables[policy.REQUESTS.name].select("RequId"),
        [("Müller",), ("Möller",), ("Moor",)],
    )
    assert_same_rows(
        tables[REJECTED_DOCUMENTS].select("position", "status"),
        enumerate(["undecodable"] * 2),
    )
    by_encoding = tables[DOCUMENT_SOURCES].groupBy("encoding", "status").count()
    loaded = [
        ("UTF-16", "loaded", 2),
        ("ISO-8859-1", "loaded", 2),
        ("UTF-8", "loaded", 1),
    ]
    assert_same_rows(by_encoding, [*loaded, ("UTF-8", "undecodable", 2)])


def test_withdraw_preserves_rows_from_other_files_and_rewrites_only_affected_tables(
    spark, tmp_path
):
    unique = FULL_REQUEST.replace("Q-1", "own")
    shared = request("<RequId>shared</RequId>")
    output = tmp_path / "out"
    source = write_xml_folder(
        tmp_path / "in", unique + shared, shared + FULL_REQUEST, request("")
    )
    load_xml_files(spark, source, str(output), record_sources=True)

    def withdraw(file_index: int) -> set[str]:
        before = parquet_file_mtimes(output)
        sources = read_sources(spark, str(output))
        withdraw_files(
            sources.filter(sources.file.endswith(f"/{file_index}.xml")), str(output)
        )
        return {
            path.parent.name
            for path, _ in parquet_file_mtimes(output).items() - before.items()
        }

    assert withdraw(2) == {policy.REQUESTS.name, WITHDRAWN_FILES}
    assert (len(withdraw(0)), withdraw(0)) == (len(POLICY.tables) + 1, set())
    remaining = load_xml_files(spark, f"{source}/1.xml", str(tmp_path / "remaining"))
    assert_same_rows(
        union_table_rows(read_tables(spark, str(output)), POLICY),
        union_table_rows(remaining, POLICY),
    )
    withdraw(1)
    assert union_table_rows(read_tables(spark, str(output)), POLICY).isEmpty()


def first_requ_ids(rows: list[tuple]) -> set:
    """Return the first RequId of each request row. The field is inferred as an array if any document repeats it."""
    requ_ids = [
        json.loads(text).get("RequId")
        for name, *_, text in rows
        if name == policy.REQUESTS.name
    ]
    return {value[0] if isinstance(value, list) else value for value in requ_ids}


def test_inferred_load_preserves_referential_integrity_and_all_requests(
    spark, data_dir, tmp_path
):
    source = odd_data.write_xml_files(tmp_path / "in", table(data_dir, "message_files"))
    tables = load_with_inferred_schema(spark, source, str(tmp_path / "out"))
    rows = collect_rows(union_table_rows(tables, POLICY))
    keys = {key for _, key, *_ in rows}
    assert len(keys) == len(rows)
    assert all(
        {parent_key, request_key} - {None} <= keys
        for _, _, parent_key, request_key, _ in rows
    )
    assert first_requ_ids(rows) == {
        brute_force.to_typed_value(root)["RequId"]
        for *_, root in brute_force.read_uploaded_documents(data_dir)
    }


def test_proposed_schema_is_saved_as_struct_type_json(spark, odd_dir, tmp_path):
    propose_message_schema(read_messages(spark, odd_dir), str(tmp_path))
    schema = StructType.fromJson(json.loads((tmp_path / SCHEMA_FILE).read_text()))
    assert schema["Producer"].dataType.typeName() == "array"
    assert schema["Count"].dataType.simpleString() == "bigint"
