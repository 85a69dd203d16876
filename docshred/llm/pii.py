"""Detect PII with a span classifier trained on the corpus itself by weak supervision.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation estimates each labeler's
reliability from their agreement and turns the votes into soft labels. A logistic regression is trained on these labels
using the span's shape, words and context, so it also uses features no labeler covers. It makes the final prediction.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, pmod, xxhash64

from docshred.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from docshred.llm.rows import column, make_text_udf
from docshred.llm.spans import SPANS_TYPE
from docshred.llm.weak_supervision import (
    estimate_reliabilities,
    posterior,
    sigmoid,
    train_logistic,
)
from docshred.workspace import staged

TRAINING_SPANS = 50_000
MAX_VOTE_PATTERNS = 1_000_000
THRESHOLD = 0.65
_HASHED_FEATURES = 1 << 15

type Labeler = Callable[[Candidate], int]


def _word_shape(value: str) -> str:
    """Return the collapsed word shape, e.g. ``Xx Xx`` for a name or ``0-0-0`` for a number with two hyphens."""
    shape = "".join(
        "X" if char.isupper() else "x" if char.isalpha() else char for char in value
    )
    return re.sub(r"(.)\1++", r"\1", re.sub(r"\d", "0", shape))


def _hashed_features(span: Candidate) -> list[int]:
    """Return the hashed feature indices for the span's shape, words and context."""
    features = [
        "any",
        f"shape {_word_shape(span.value)}",
        *(f"word {word}" for word in span.words if word.isalpha()),
        *(f"before {word}" for word in span.before if word.isalpha()),
        *(f"after {word}" for word in span.after[:2] if word.isalpha()),
    ]
    return sorted(
        {
            crc32(f"{span.kind} {feature}".encode()) % _HASHED_FEATURES
            for feature in features
        }
    )


def _vote_features(votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature index of each non-abstain vote. Vote features are indexed after the hashed ones."""
    rows, labelers = np.nonzero(votes)
    return rows, _HASHED_FEATURES + 2 * labelers + (votes[rows, labelers] > 0)


def _extract_examples(
    text: str, labelers: Sequence[Labeler]
) -> list[tuple[list[int], list[int]]]:
    return [
        ([labeler(span) for labeler in labelers], _hashed_features(span))
        for span in find_candidates(text)
    ]


@dataclass(frozen=True)
class PiiModel:
    """The labelers, their estimated reliabilities, and the weights of the span classifier."""

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    weights: np.ndarray

    def score(self, span: Candidate) -> float:
        _, vote_indices = _vote_features(
            np.array([[labeler(span) for labeler in self.labelers]])
        )
        return float(
            sigmoid(
                self.weights[_hashed_features(span)].sum()
                + self.weights[vote_indices].sum()
            )
        )

    def spans(
        self, text: str, threshold: float = THRESHOLD
    ) -> list[tuple[str, int, int, bool, float]]:
        """Return all base spans, plus other spans that reach ``threshold`` and are not nested in an accepted span."""
        accepted, max_end = [], 0
        for span in sorted(
            find_candidates(text),
            key=lambda span: (span.start, -span.end, KINDS.index(span.kind)),
        ):
            is_base = span.kind in BASE_KINDS
            score = self.score(span)
            if is_base or score >= threshold and span.end > max_end:
                accepted.append((span.kind, span.start, span.end, is_base, score))
                max_end = max(max_end, span.end)
        return sorted(accepted, key=lambda span: (KINDS.index(span[0]), span[1]))


def _vote_matrix(table: pa.Table, labelers: int) -> np.ndarray:
    return (
        pc.list_flatten(table["votes"])
        .to_numpy()
        .astype(np.int64)
        .reshape(len(table), labelers)
    )


def _training_sample(
    examples: DataFrame, patterns: DataFrame, num_patterns: int, max_examples: int
) -> pa.Table:
    """Sample up to ``max_examples`` by hash, stratified equally by vote pattern so that rare patterns are kept."""
    hash_fraction = pmod(xxhash64("features"), lit(1 << 52)) / (1 << 52)
    ranked = examples.join(patterns, "votes").withColumn(
        "turn", hash_fraction * col("examples")
    )
    within_quota = ranked.filter(col("turn") < max_examples / max(1, num_patterns))
    return (
        within_quota.orderBy("turn", "votes", "features")
        .limit(max_examples)
        .select("votes", "features")
        .toArrow()
    )


def _train_classifier(sample: pa.Table, reliabilities: np.ndarray) -> np.ndarray:
    """Train on each example both with and without its vote features, so the classifier cannot rely on votes alone."""
    votes = _vote_matrix(sample, len(reliabilities))
    features = sample["features"].combine_chunks()
    feature_rows = pc.list_parent_indices(features).to_numpy()
    feature_indices = pc.list_flatten(features).to_numpy()
    vote_rows, vote_indices = _vote_features(votes)
    return train_logistic(
        np.concatenate([feature_rows, vote_rows, feature_rows + len(votes)]),
        np.concatenate([feature_indices, vote_indices, feature_indices]),
        np.tile(posterior(votes, reliabilities), 2),
        _HASHED_FEATURES + 2 * len(reliabilities),
    )


def fit_pii_model(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    training_spans: int = TRAINING_SPANS,
    text_col: str = "text",
) -> PiiModel:
    """Fit a PII model on unlabelled text. The result is deterministic and independent of partitioning.

    Labeler reliabilities are estimated from all candidate spans, aggregated in Spark by vote pattern. Only the
    classifier is fitted on a sample, of at most ``training_spans`` examples. Duplicate rows count each time. Input
    without any candidate spans, including empty input, produces a model that adds nothing to the base spans.
    """
    examples_udf = make_text_udf(
        partial(_extract_examples, labelers=labelers),
        "array<struct<votes: array<tinyint>, features: array<int>>>",
    )
    exploded = docs.select(examples_udf(column(text_col)).alias("examples")).select(
        inline("examples")
    )
    count_exprs = F.sum("times").alias("spans"), count("*").alias("examples")
    with (
        staged(
            exploded.groupBy("votes", "features").agg(count("*").alias("times")),
            "pii-examples",
        ) as examples,
        staged(
            examples.groupBy("votes").agg(*count_exprs), "vote-patterns"
        ) as patterns,
    ):
        pattern_counts = (
            patterns.orderBy("votes").limit(MAX_VOTE_PATTERNS + 1).toArrow()
        )
        if len(pattern_counts) > MAX_VOTE_PATTERNS:
            raise ValueError(
                f"the labelers vote in more than {MAX_VOTE_PATTERNS} different ways"
            )
        sample = _training_sample(
            examples, patterns, len(pattern_counts), training_spans
        )
    reliabilities = estimate_reliabilities(
        _vote_matrix(pattern_counts, len(labelers)), pattern_counts["spans"].to_numpy()
    )
    return PiiModel(labelers, reliabilities, _train_classifier(sample, reliabilities))


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
    output_col: str = "pii",
) -> DataFrame:
    """Add an array column of PII spans, sorted by kind and start offset, in the format ``spans.redact`` accepts.

    Base spans are always included: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. The classifier adds the other ``KINDS`` where its score reaches ``threshold``.
    No shuffle is required.

    Texts are scanned in full, in linear time, and null or empty text yields no spans. Rows are processed independently,
    so duplicates are preserved and empty input stays empty. An existing column named ``output_col`` is replaced.
    """
    spans_udf = make_text_udf(partial(model.spans, threshold=threshold), SPANS_TYPE)
    return docs.withColumn(output_col, spans_udf(column(text_col)))
