"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docshred.llm import queries
from docshred.llm.secret_scan import (
    BASE_RULES,
    AllowList,
    SecretScanner,
    find_secrets,
    window_entropies,
)
from docshred.llm.spans import redact
from tests.compare import assert_same_rows, table
from tests.llm import plain
from tests.llm.corpus import make_documents, collect_by_doc_id

SCANNER = SecretScanner()
KEY = "q7Zk2Vx9LmP4tR8wYb3NcH6dJ5sG1fAe"
FRAGMENTS = [
    *"'\" :=\n-ſK𠮷",
    "token",
    "PassWd",
    "api_key",
    "apikey",
    "AKIA",
    "A1B2C3D4",
    "0a1b2c3d4e5f",
    "x.y/z",
]


def find_extended_secrets(text: str, scanner: SecretScanner = SCANNER) -> list[str]:
    return [
        text[start:end] for _, start, end, is_base, _ in scanner(text) if not is_base
    ]


def test_incremental_entropies_match_brute_force():
    text = "".join(random.Random(1).choices("aab0123XYZ", k=3000))
    windows = [Counter(text[start : start + 20]) for start in range(len(text) - 19)]
    expected = [
        -sum(count / 20 * log2(count / 20) for count in window.values())
        for window in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "alphabet",
    [
        digits + "ABCDEF",
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
        ascii_letters + digits + "+/",
    ],
)
def test_exact_match_recall_on_random_keys(alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    assert sum(
        find_extended_secrets(f"use {key} here") == [key] for key in keys
    ) >= 0.95 * len(keys)


def test_detects_key_inside_long_low_entropy_string():
    (detected,) = find_extended_secrets(f"{'a0' * 5000}{KEY}{'a0' * 5000}")
    assert KEY in detected and len(detected) < len(KEY) + 20


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9d47-4a60-b5e2-7c19d0a4f836",
        "QuickBrownFoxJumpsOverLazyDogsHTTPFactory2",
        "lookupAllDataSourcesInPython",
        "usr/lib/x86_64-linux-gnu/libjpeg-turbo8",
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "31415926535897932384626433832795",
        f"integrity: {KEY}",
        f"data:image/png;base64,{KEY}",
        f"{KEY}EXAMPLE",
        f"sha384-{KEY}",
    ],
)
def test_allow_list_suppresses_false_positives(text):
    assert find_extended_secrets(text) == []


def test_allow_list_is_configurable_and_never_suppresses_base_spans():
    assert find_extended_secrets(
        f"integrity: {KEY}", SecretScanner(allowed=AllowList((), ()))
    ) == [KEY]
    assert [
        span[0]
        for span in SecretScanner(allowed=AllowList([".*"]))(f"{KEY} token={KEY}")
    ] == ["assign"]


@settings(database=None, deadline=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [span[:3] for span in SCANNER(text) if span[3]] == plain.find_base_secrets(
        text
    )


def test_batch_scan_matches_per_document_scan(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*FRAGMENTS, KEY], k=rng.randrange(9))) for _ in range(3000)
    ]
    actual = collect_by_doc_id(find_secrets(make_documents(spark, texts)), "secrets")
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(SCANNER, texts)
    )


def test_redaction_merges_overlapping_spans(spark):
    scanned_df = find_secrets(
        make_documents(spark, [f'𠮷 token = "{"0a1b2c3d4e5f" * 2}" or {KEY}.'])
    )
    assert (
        scanned_df.select(redact(col("text"), col("secrets"))).first()[0]
        == '𠮷 [ASSIGN]" or [ENTROPY].'
    )


def test_sample_corpus_report_matches_base_spans_and_flags_no_clean_documents(
    spark, sample_dir
):
    expected = []
    for row in table(sample_dir, "documents"):
        spans = plain.find_base_secrets(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(plain.format_spans(spans).encode()).hexdigest(),
                bool(spans),
            )
        )
    report = queries.secret_report(spark, sample_dir)
    assert_same_rows(
        report.withColumn("spans", col("spans") != "").drop("n_added"), expected
    )
