"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docshred.llm import queries
from docshred.llm.pii import find_pii, fit_pii_model
from docshred.llm.pii_labelers import BASE_KINDS, LABELERS, find_candidates
from docshred.llm.spans import redact
from docshred.llm.weak_supervision import estimate_reliabilities
from tests.compare import assert_same_rows, table
from tests.llm import plain
from tests.llm.corpus import make_documents, collect_by_doc_id, generate_text

PII_EXAMPLES = [
    (
        "Dear Mr. {}, thanks.",
        "name",
        ["John Smith", "Pierre Dubois", "Zorin Quell", "Stefan Oakhollow"],
    ),
    (
        "signed by {} today",
        "name",
        ["Maria Garcia", "Hans Müller", "Emma Fenwick", "Jane Q. Miller"],
    ),
    (
        "she lives at {} now",
        "address",
        ["12 Fen Street", "4 rue de la Tourbe", "Moorweg 17"],
    ),
    (
        "he was born {} there",
        "birthdate",
        ["1980-04-02", "3 May 1975", "June 4, 1990", "02.11.1968"],
    ),
    ("her SSN is {} indeed", "ssn", ["219-09-9999", "078-05-1120"]),
    (
        "pay to IBAN {} soon",
        "iban",
        ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    ),
    ("please call {} later", "telephone", ["(212) 555-0142", "415-555-0199"]),
    ("write to {} instead", "mailbox", ["fen [at] moor [dot] test"]),
    ("my passport {} expired", "account", ["48210975", "9034 5521 77"]),
]
NON_PII_TEXTS = [
    "the Moor Foundation opened in New Fenland",
    "published 2021-03-04 by Peat Press",
    "order 48210975 has shipped",
    "part 000-12-3456 is out of stock",
    "all 12 Angry Herons flew on 3 May 2020",
    "the Great Marsh counts 90345521 reeds at 12:30:45",
]


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, tuple]]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        template, kind, values = rng.choice(PII_EXAMPLES)
        value = rng.choice(values)
        filler = [generate_text(rng.random(), 9) for _ in range(2)]
        text = f"{filler[0]} {template.format(value)} {filler[1]} {rng.choice(NON_PII_TEXTS)}"
        texts.append((text, (kind, text.index(value), text.index(value) + len(value))))
    return texts


@pytest.fixture(scope="module")
def training(spark):
    return make_documents(spark, [text for text, _ in generate_labelled_texts(1, 600)])


@pytest.fixture(scope="module")
def model(training):
    return fit_pii_model(training)


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(rng.random((60_000, 5)) < true_reliabilities, labels, -labels)
    votes[rng.random(votes.shape) < 0.4] = 0
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_held_out_precision_and_recall(spark, model):
    texts, expected = zip(*generate_labelled_texts(2, 300))
    spans = collect_by_doc_id(find_pii(make_documents(spark, texts), model), "pii")
    predicted = {
        (i, span["kind"], span["start"], span["end"])
        for i, doc_spans in enumerate(spans)
        for span in doc_spans
    }
    true_positives = predicted & {(i, *span) for i, span in enumerate(expected)}
    assert len(true_positives) >= 0.95 * len(expected)
    assert len(true_positives) >= 0.95 * len(predicted)


def test_uninformative_labeler_gets_low_reliability(training):
    def guess(span):
        return 1 if len(span.before[0]) % 2 else -1

    reliabilities = fit_pii_model(training, (*LABELERS, guess)).reliabilities
    assert reliabilities[-1] < 0.6 < np.median(reliabilities[:-1])


def test_model_fit_on_sample_is_independent_of_partitioning(training):
    baseline, repartitioned = (
        fit_pii_model(docs, training_spans=200)
        for docs in (training, training.repartition(5))
    )
    assert (baseline.weights == repartitioned.weights).all()


FRAGMENTS = [
    *"a@.-_+ ()09é\n",
    "255",
    "256",
    "b.c",
    "1.2.3.4",
    "4111111111111111",
    "4111 1111",
    "+1 555 0100 199",
]


@settings(database=None, deadline=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidates(text) if span.kind in BASE_KINDS
    ] == plain.find_base_pii(text)


@pytest.mark.parametrize(
    "run", ["a", "1", "1 ", "1.", "+1", "A", "Ab ", "a.", "f:", "0"]
)
def test_long_runs_take_linear_time(run):
    spans = find_candidates(f"{run * 60_000} [at] @ x@y.test")
    assert [span.value for span in spans if span.kind == "email"] == ["x@y.test"]


def test_spans_use_code_point_offsets_and_can_be_redacted(spark, model):
    texts = ["𠮷 fen@moor.test, +1 (212) 555-0142 and Dr. John Smith", "nothing", None]
    scanned_df = find_pii(make_documents(spark, texts), model).withColumn(
        "clean", redact(col("text"), col("pii"))
    )
    assert collect_by_doc_id(scanned_df, "clean") == [
        "𠮷 [EMAIL], [PHONE] and Dr. [NAME]",
        "nothing",
        None,
    ]


def test_sample_corpus_report_matches_base_spans_and_flags_no_clean_documents(
    spark, sample_dir
):
    expected = []
    for row in table(sample_dir, "documents"):
        spans = plain.find_base_pii(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(plain.format_spans(spans).encode()).hexdigest(),
                bool(spans),
            )
        )
    report = queries.personal_data_report(spark, sample_dir)
    assert_same_rows(
        report.withColumn("spans", col("spans") != "").drop("n_added"), expected
    )
