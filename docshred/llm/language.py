"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of length one to three, with a space marking word boundaries.
The distance from a document to a language is the sum of the n-gram rank differences between their profiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
)

from docshred.llm.rows import column, unused_column_name, make_text_udf
from docshred.llm.text import BLOCK_LENGTH, SPACE, WordNormalizer, split_into_blocks

UNDETERMINED = "und"
PROFILE_LENGTH = 1000
DOCUMENT_LENGTH = 300
MIN_SCORE = 0.55
MAX_LANGUAGES = 1000

# Each n-gram is packed into a single integer, using 21 bits per code point.
_POINT_BITS = 21
_LETTERS_AND_MARKS = "LM"

type Profiles = Mapping[str, Sequence[str]]


def _encode(gram: str) -> int:
    return sum(
        ord(char) << _POINT_BITS * position
        for position, char in enumerate(reversed(gram))
    )


def _decode(gram: int) -> str:
    return _decode(gram >> _POINT_BITS) + chr(gram % (1 << _POINT_BITS)) if gram else ""


def _grams(code_points: np.ndarray) -> np.ndarray:
    code_points = code_points.astype(np.int64)
    in_word = code_points != SPACE
    bigrams = code_points[:-1] << _POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _POINT_BITS | code_points[2:]
    return np.concatenate([code_points[in_word], bigrams, trigrams[in_word[1:-1]]])


def _count_grams(
    texts: Iterable[str], normalizer: WordNormalizer
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams across all texts, in ascending order, and their counts."""
    grams = counts = np.empty(0, np.int64)
    for block in (block for text in texts for block in split_into_blocks(text)):
        new_grams, new_counts = np.unique(
            _grams(normalizer.code_points(block)), return_counts=True
        )
        if len(grams):
            new_grams, inverse_indices = np.unique(
                np.append(grams, new_grams), return_inverse=True
            )
            new_counts = np.bincount(
                inverse_indices, np.append(counts, new_counts)
            ).astype(np.int64)
        grams, counts = new_grams, new_counts
    return grams, counts


def _concat_short_texts(texts: Iterable[str]) -> Iterator[str]:
    """Concatenate short texts to avoid the overhead of counting each one separately."""
    buffer, length = [], 0
    for text in texts:
        buffer.append(text)
        length += len(text)
        if length >= BLOCK_LENGTH // 2:
            yield " ".join(buffer)
            buffer, length = [], 0
    yield " ".join(buffer)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalizer = WordNormalizer(_LETTERS_AND_MARKS)
    for batch in batches:
        languages, texts = batch["lang"], batch["text"].cast(pa.large_binary())
        for language in languages.unique():
            row_indices = pc.indices_nonzero(pc.equal(languages, language)).to_pylist()
            grams, counts = _count_grams(
                _concat_short_texts(
                    texts[i].as_py().decode(errors="replace") for i in row_indices
                ),
                normalizer,
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )


def learn_profiles(
    labeled_docs: DataFrame,
    length: int = PROFILE_LENGTH,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, list[str]]:
    """Return the top ``length`` n-grams per language, ranked by frequency over the full text of all rows.

    Ties are broken by n-gram length (shortest first), then by code point. Rows with no language or no words are
    ignored, and duplicate rows are counted each time. The result is JSON-serializable. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` languages.
    """
    samples = labeled_docs.select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).cast("string").alias("text"),
    )
    partial_counts = samples.dropna().mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    ranked = totals.withColumn("rank", rank).filter(col("rank") <= length)
    grams_by_rank = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(grams_by_rank)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    return {language: [_decode(gram) for gram in grams] for language, grams in profiles}


class Classifier:
    """Finds the language profile nearest to a text. Profiles are flattened into one index, sorted by n-gram."""

    def __init__(self, profiles: Profiles, document_length: int = DOCUMENT_LENGTH):
        self._languages = sorted(profiles)
        self._document_length = document_length
        self._penalty = max(
            [PROFILE_LENGTH, document_length, *map(len, profiles.values())]
        )
        entries = sorted(
            (_encode(gram), language_index, rank)
            for language_index, language in enumerate(self._languages)
            for rank, gram in enumerate(profiles[language])
        )
        self._grams, self._numbers, self._ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )
        self._folder = WordNormalizer(_LETTERS_AND_MARKS)

    def _distances(self, profile: np.ndarray) -> np.ndarray:
        """Compute the out-of-place distance to each language. Missing n-grams incur the maximum penalty."""
        starts = self._grams.searchsorted(profile)
        match_counts = self._grams.searchsorted(profile, side="right") - starts
        doc_ranks = np.arange(len(profile)).repeat(match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (starts - match_counts.cumsum() + match_counts)[doc_ranks]
        )
        reductions = self._penalty - np.abs(self._ranks[entry_indices] - doc_ranks)
        return self._penalty * len(profile) - np.bincount(
            self._numbers[entry_indices], reductions, len(self._languages)
        )

    def __call__(self, text: str) -> tuple[str, float]:
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams, counts = _count_grams([text], self._folder)
        profile = grams[np.argsort(-counts, kind="stable")[: self._document_length]]
        distances = self._distances(profile)
        return self._languages[distances.argmin()], 1 - distances.min() / (
            self._penalty * len(profile)
        )


def identify_language(
    docs: DataFrame,
    profiles: Profiles,
    document_length: int = DOCUMENT_LENGTH,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct of the nearest language (``lang``) and its ``score``. Reads only the text and does not shuffle.

    The document profile is the ``document_length`` most frequent n-grams of the full text. The score is 1 if their
    ranks match the language profile exactly, and 0 if that profile contains none of them. Ties are broken by language
    name, in ascending order.

    The result is ``und`` with score 0 if the text is null, has no letters, or ``profiles`` is empty. Rows are
    classified independently, so duplicates are preserved and empty input gives empty output. An existing
    ``output_col`` column is replaced.
    """
    classify = make_text_udf(
        Classifier(profiles, document_length), "struct<lang: string, score: double>"
    )
    return docs.withColumn(output_col, classify(column(text_col)))


def score_threshold(profile: Sequence[str], min_score: float = MIN_SCORE) -> float:
    """Return the minimum score required to accept a text as being in the profile's language.

    With a larger alphabet, unigrams take up more of the profile, so it covers fewer of a text's trigrams.
    The threshold is therefore close to ``min_score`` for the Latin script, and about a fifth of that for Chinese.
    """
    return min_score * (sum(len(gram) > 1 for gram in profile) / len(profile)) ** 3


def keep_known_languages(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows whose text meets the ``score_threshold`` of its nearest language. Columns are unchanged.

    Rows whose text is null or has no letters are always dropped. If ``profiles`` is empty, all other rows are kept.
    """
    if not profiles:
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    thresholds = [score_threshold(profile, min_score) for profile in profiles.values()]
    threshold_by_lang = map_from_arrays(lit(list(profiles)), lit(thresholds))
    prediction_col = unused_column_name(docs, "language")
    scored = identify_language(
        docs, profiles, text_col=text_col, output_col=prediction_col
    )
    return scored.filter(
        scored[prediction_col].score >= threshold_by_lang[scored[prediction_col].lang]
    ).drop(prediction_col)
