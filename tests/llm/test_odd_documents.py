"""Edge case tests for all document operators and pipeline stages: nulls, duplicates, column collisions, empty input."""

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from docshred.llm.decontamination import find_leaks
from docshred.llm.language import identify_language, learn_profiles
from docshred.llm.licenses import find_licenses
from docshred.llm.line_dedup import remove_repeated_chunks
from docshred.llm.mixing import plan_mix, build_cyclic_weights
from docshred.llm.pii import find_pii, fit_pii_model
from docshred.llm.secret_scan import find_secrets
from docshred.llm.simhash import near_duplicate_groups
from docshred.workspace import create_small_dataframe
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, lines, generate_text

BENCHMARK_ITEM = generate_text("item", 12)
PASSAGE = "\n".join(lines("passage", 2))
# The email address and password at the end are fake.
LONG_TEXT = f"{generate_text('long', 300_000)} {BENCHMARK_ITEM} fen@moor.test password=hunter22 All rights reserved"
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "north", "a", 0),
    (3, " \n\t", "north", "a", 3),
    (4, LONG_TEXT, "north", "a", len(LONG_TEXT)),
    (5, PASSAGE, "north", "a", None),
    (5, PASSAGE, "north", "a", None),
    (5, generate_text("same id", 30), None, "a", 1),
    (6, PASSAGE, "north", "a", 2),
    (None, generate_text("no id", 30), "north", None, 3),
]
# The operators' temporary column names, plus a dotted name that Spark would parse as a nested field.
COLLIDING_COLUMNS = "KEY place copies wanted suspects rewritten text_digest further_leaks hash fingerprint size a.b".split()
OUTPUT_COLUMNS = ["language", "leaks", "licenses", "pii", "secrets", "removed"]


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS):
    indexed_df = create_small_dataframe(
        spark, [(*row, i) for i, row in enumerate(rows)], f"{DOCUMENT_SCHEMA}, row int"
    )
    return indexed_df.withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS + OUTPUT_COLUMNS}
    )


def make_benchmark(spark):
    return create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    )


def collect_in_row_order(df, expr) -> list:
    return [value for _, value in sorted(collect_rows(df.selectExpr("row", expr)))]


def columns_unchanged(df, columns) -> bool:
    return collect_rows(df.select(*(f"`{name}`" for name in columns)).distinct()) == [
        tuple(columns)
    ]


LONG_TEXT_MASK = [0, 0, 0, 1, 0, 0, 0, 0, 0]
EXPECTED_LANGUAGES = ["und"] * 3 + ["north"] * 6
ANNOTATORS = {
    "language": (
        lambda df: identify_language(df, learn_profiles(df)),
        "language.lang",
        EXPECTED_LANGUAGES,
    ),
    "leaks": (
        lambda df: find_leaks(df, make_benchmark(df.sparkSession)),
        "size(leaks)",
        LONG_TEXT_MASK,
    ),
    "licenses": (find_licenses, "size(licenses)", LONG_TEXT_MASK),
    "pii": (lambda df: find_pii(df, fit_pii_model(df)), "size(pii)", LONG_TEXT_MASK),
    "secrets": (find_secrets, "size(secrets)", LONG_TEXT_MASK),
    "removed": (remove_repeated_chunks, "removed.lines", [0, 0, 0, 0, 0, 0, 0, 2, 0]),
}


@pytest.mark.parametrize("output", ANNOTATORS)
def test_annotator_preserves_rows_and_overwrites_only_its_output_column(spark, output):
    (annotate, expr, expected), docs_df = ANNOTATORS[output], make_edge_case_documents(
        spark
    )
    annotated_df = annotate(docs_df)
    assert annotated_df.columns == docs_df.columns
    assert collect_in_row_order(annotated_df, expr) == expected
    assert columns_unchanged(
        annotated_df,
        [name for name in COLLIDING_COLUMNS + OUTPUT_COLUMNS if name != output],
    )
    assert collect_rows(annotate(make_edge_case_documents(spark, []))) == []


@pytest.mark.parametrize("output", ANNOTATORS)
def test_annotator_tolerates_invalid_utf8(spark, output):
    malformed_text = concat(lit(b"\xff\xc3").cast("string"), lit(PASSAGE))
    annotate, expr, _ = ANNOTATORS[output]
    assert (
        len(
            collect_in_row_order(
                annotate(
                    make_edge_case_documents(spark, EDGE_CASE_ROWS[5:8]).withColumn(
                        "text", malformed_text
                    )
                ),
                expr,
            )
        )
        == 3
    )


def test_near_duplicate_groups_handles_edge_cases(spark):
    groups_df = near_duplicate_groups(make_edge_case_documents(spark)).select(
        "doc_id", "component_id", "is_first"
    )
    blank_text_rows = [(1, 1, True), (2, 1, False), (3, 1, False)]
    assert_same_rows(
        groups_df,
        [
            *blank_text_rows,
            (4, 4, True),
            *[(5, 5, True)] * 3,
            (6, 5, False),
            (None, None, True),
        ],
    )
    assert near_duplicate_groups(make_edge_case_documents(spark, [])).isEmpty()


def test_plan_mix_handles_edge_cases(spark):
    docs_df = make_edge_case_documents(spark)
    empty_df = make_edge_case_documents(spark, [])
    plan_df = plan_mix(docs_df, build_cyclic_weights(docs_df, (1, 2)))
    expected_sizes = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, len(LONG_TEXT.split())),
        (5, 16),
        (5, 30),
        (6, 16),
        (None, 30),
    ]
    assert_same_rows(plan_df.select("doc_id", "size"), expected_sizes)
    assert_same_rows(
        plan_df.filter("source IS NULL").select("doc_id", "target", "taken"),
        [(1, 90.0, 0), (None, 90.0, 90)],
    )
    assert plan_mix(empty_df, build_cyclic_weights(empty_df, (1, 2))).isEmpty()


EXPECTED_RETAINED_ROWS = {
    "language_id": [3, 4, 5, 6, 7, 8],
    "line_dedup": [0, 1, 2, 3, 4, 5, 6, 8],
    "near_dedup": [0, 3, 4, 6, 8],
    "decontaminate": [0, 1, 2, 4, 5, 6, 7, 8],
}


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_pipeline_stage_handles_edge_cases(spark, tmp_path, name, apply):
    make_benchmark(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs_df = make_edge_case_documents(spark)
    result_df = apply(spark, docs_df, str(tmp_path))
    assert columns_unchanged(result_df, COLLIDING_COLUMNS + OUTPUT_COLUMNS)
    assert (
        collect_rows(apply(spark, make_edge_case_documents(spark, []), str(tmp_path)))
        == []
    )
    if name in EXPECTED_RETAINED_ROWS:
        assert (result_df.dtypes, collect_in_row_order(result_df, "row")) == (
            docs_df.dtypes,
            EXPECTED_RETAINED_ROWS[name],
        )
    else:
        assert [
            row for row in collect_in_row_order(result_df, "row") if row in (0, 3, 5, 8)
        ] == [0, 0, 0, 3, 8, 8, 8]
