"""Tests for finding mismatches between source and loaded data. The request and its corruptions are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

from docshred import queries
from docshred.cli import main
from docshred.jobs.verify import build_expected_listing, find_mismatches
from docshred.operators.shred import cell_names
from docshred.plans.policy import LAYOUT, POLICY, PRODUCER_INFOS, ROW_TAG, SHORT_NAMES
from docshred.sources.xml_files import parse_closed_documents, read_documents
from docshred.workspace import create_small_dataframe
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows, run_sql, table, written_rows
from tests.test_queries_against_sql import SQL_BY_QUERY

LISTING_SCHEMA = "table_name string, row_key string, cells array<string>"
CONTRACT_XML = (
    '<ProducerInfo id="Müller"><ContractNumber>007</ContractNumber></ProducerInfo>'
)
REQUEST_XML = (
    f"<{ROW_TAG}><RequId>1</RequId><Producer>{CONTRACT_XML}</Producer></{ROW_TAG}>"
)
CORRUPTIONS = {
    "wrong_ancestor": {"FK_PersAutoPolicyModRq": "0" * 40},
    "swapped": {"ProducerInfo_id": "007", "ContractNumber": "Müller"},
    "null_or_empty": {"ProducerSubCode": ""},
    "word_null": {"ProducerSubCode": "null"},
    "lost": {"ContractNumber": None},
    "padded": {"ContractNumber": "007 "},
    "letter_case": {"ProducerInfo_id": "MÜLLER"},
    "leading_zeros": {"ContractNumber": "7"},
    "cut_off": {"ProducerInfo_id": "Mül"},
    "encoding": {"ProducerInfo_id": "M?ller"},
    "other": {"ContractNumber": "008"},
}


def test_classifies_each_mismatch_type(spark, tmp_path):
    (tmp_path / "request.xml").write_text(REQUEST_XML, encoding="utf-8")
    documents_df = parse_closed_documents(
        read_documents(spark, str(tmp_path), ROW_TAG), LAYOUT
    )
    request, producer, contract = sorted(
        collect_rows(build_expected_listing(documents_df))
    )
    expected_cells = dict(zip(cell_names(POLICY, PRODUCER_INFOS), contract[2]))
    corrupted_rows = [
        (*contract[:2], list((expected_cells | changes).values()))
        for changes in CORRUPTIONS.values()
    ]
    mismatches_df = find_mismatches(
        documents_df,
        create_small_dataframe(
            spark, [request, *corrupted_rows * 2, ("notes", "1", None)], LISTING_SCHEMA
        ),
    )
    count_mismatches = [
        (*producer[:2], "missing", 0),
        ("notes", "1", "unexpected", 1),
        (*contract[:2], "repeated", 22),
    ]
    value_mismatches = [
        (*contract[:2], "altered", 2, name, expected_cells[name], actual, cause)
        for cause, changes in CORRUPTIONS.items()
        for name, actual in changes.items()
    ]
    assert_same_rows(
        mismatches_df,
        [(*row, None, None, None, None) for row in count_mismatches] + value_mismatches,
    )


def test_sample_load_mismatches_agree_with_reference_sql(spark, sample_dir, tmp_path):
    (tmp_path / "parsed_requests.parquet").symlink_to(
        f"{sample_dir}/loaded_source.parquet"
    )
    expected = []
    for short_name, policy_table in SHORT_NAMES.items():
        reference_rows = run_sql(
            str(tmp_path), SQL_BY_QUERY[getattr(queries, short_name)]
        ).to_pylist()
        reference_by_key = {
            row.pop(policy_table.primary_key): row for row in reference_rows
        }
        loaded_rows = (
            row
            for row in table(sample_dir, "loaded_rows")
            if row["table_name"] == short_name
        )
        loaded_by_key = group_by_key(
            (row["pk"], row["cells"] or {}) for row in loaded_rows
        )
        for key in reference_by_key.keys() | loaded_by_key.keys():
            versions = loaded_by_key.get(key, [])
            faults = {
                "missing": not versions,
                "unexpected": key not in reference_by_key,
                "repeated": len(versions) > 1,
            }
            expected += [
                (policy_table.name, key, fault, len(versions), None, None)
                for fault in faults
                if faults[fault]
            ]
            cells = (
                (name, value, row.get(name))
                for name, value in reference_by_key.get(key, {}).items()
                for row in versions
            )
            mismatch_counts = Counter(
                (name, actual and str(actual))
                for name, value, actual in cells
                if actual != value
            )
            expected += [
                (policy_table.name, key, "altered", count, *cell)
                for cell, count in mismatch_counts.items()
            ]
    mismatches_df = queries.locate_load_damage(spark, sample_dir)
    assert {row[2] for row in expected} == {
        "missing",
        "unexpected",
        "repeated",
        "altered",
    }
    assert_same_rows(mismatches_df.drop("expected", "cause"), expected)
    assert not mismatches_df.filter(col("cause") == "shifted_date").isEmpty()


def test_verify_command_reports_mismatches_after_source_changes(spark, tmp_path):
    source = tmp_path / "request.xml"
    tables_dir = str(tmp_path / "tables")
    source.write_text(REQUEST_XML, encoding="utf-8")
    assert main(["load", str(source), tables_dir], spark) == 0
    assert (
        main(
            ["verify", str(source), tables_dir, "--details", str(tmp_path / "sound")],
            spark,
        )
        == 0
    )
    assert written_rows(tmp_path / "sound") == []
    source.write_text(REQUEST_XML.replace("007", "008"), encoding="utf-8")
    assert (
        main(
            ["verify", str(source), tables_dir, "--details", str(tmp_path / "damage")],
            spark,
        )
        == 1
    )
    assert Counter(row["fault"] for row in written_rows(tmp_path / "damage")) == {
        "missing": 3,
        "unexpected": 3,
    }
