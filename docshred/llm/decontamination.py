"""Detect benchmark items in training text, even if slightly edited, using pigeonhole approximate string matching.

Texts are compared word by word, ignoring case, punctuation and whitespace. An item may differ from a passage by up to
``k`` word insertions, deletions or substitutions. If it is split into ``k + 1`` segments, at least one is unedited, so
an exact search for all segments has no false negatives. The words around each hit are then verified with the
bit-parallel algorithm of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (JACM 1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    flatten,
    length,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    unhex,
)

from docshred.llm.rows import column, unused_column_name, make_text_udf
from docshred.llm.spans import RangeIndex
from docshred.llm.text import WordNormalizer, Words, is_unspaced, merge_ranges
from docshred.operators.relate import union_all
from docshred.workspace import stage

ERROR_RATE = 0.2
LINE_WORDS = 10
# Shorter items, such as "Yes", appear in many texts by chance, so they only match a text that contains nothing else.
MIN_WORDS = 3
# Scripts without spaces are compared by character. This many count as one word for ``LINE_WORDS`` and ``MIN_WORDS``.
CHARACTERS_PER_WORD = 3
# The Aho-Corasick automaton uses up to 100 bytes per character of item text in every Python worker.
BLOCK_CHARACTERS = 1_000_000


class Leak(NamedTuple):
    start: int
    end: int
    item_id: object
    distance: int
    whole: bool
    """False if only one line of the item was found."""


def edit_distances(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> list[int]:
    """Return, for each position in ``text``, the minimum edit distance from ``pattern`` to a substring ending there.

    Each column of the distance matrix is stored as two bit vectors marking the rows with a positive (``vp``) or
    negative (``vn``) vertical delta. ``hp`` and ``hn`` mark the horizontal deltas, and ``d0`` a zero diagonal delta.
    """
    symbol_masks = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp = full_mask
    vn = 0
    distance = len(pattern)
    distances = []
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        d0 = ((match_mask & vp) + vp ^ vp | match_mask | vn) & full_mask
        hp, hn = vn | full_mask ^ (d0 | vp), vp & d0
        distance += (hp >> last_row) - (hn >> last_row)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1
        distances.append(distance)
    return distances


def _find_closest_span(
    pattern: list[str], words: list[str], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the distance, start and end of the first best-matching word span, or None if it exceeds ``max_edits``."""
    distances = edit_distances(pattern, words)
    if (min_distance := min(distances)) > max_edits:
        return None
    end = distances.index(min_distance) + 1
    reverse_distances = edit_distances(
        pattern[::-1], words[max(0, end - len(pattern) - min_distance) : end][::-1]
    )
    return min_distance, end - reverse_distances.index(min_distance) - 1, end


def _length_in_words(words: list[str]) -> int:
    unspaced_chars = int(is_unspaced([ord(word[0]) for word in words]).sum())
    return len(words) - unspaced_chars + unspaced_chars // CHARACTERS_PER_WORD


class LeakFinder:
    """Searches texts for a block of ``(id, text)`` items. The automaton is built lazily inside the task."""

    def __init__(
        self,
        items: list[tuple[object, str]],
        error_rate: float = ERROR_RATE,
        line_words: int | None = LINE_WORDS,
    ):
        self._folder = WordNormalizer(split_unspaced=True)
        self._error_rate = error_rate
        self._automaton = None
        self._items = []
        for item_id, text in items:
            lines = [
                normalized
                for line in text.splitlines()
                if (normalized := self._folder.fold(line).strip())
            ]
            if lines:
                self._items.append((item_id, " ".join(lines), True))
            if line_words and len(lines) > 1:
                long_lines = (
                    line
                    for line in lines
                    if _length_in_words(line.split()) >= line_words
                )
                self._items += [(item_id, line, False) for line in long_lines]

    def _budget(self, words: Sequence[str]) -> int:
        return int(round(self._error_rate * len(words), 9))

    def _pieces(self) -> ahocorasick.Automaton:
        """Return the automaton mapping each segment to the items containing it and its end word offset in each."""
        if self._automaton is None:
            segment_index = defaultdict(list)
            for item_index, (_, normalized, _) in enumerate(self._items):
                words = normalized.split()
                num_segments = self._budget(words) + 1
                for start, end in pairwise(
                    len(words) * i // num_segments for i in range(num_segments + 1)
                ):
                    segment_index[f" {' '.join(words[start:end])} "].append(
                        (item_index, end)
                    )
            self._automaton = ahocorasick.Automaton()
            for segment, postings in segment_index.items():
                self._automaton.add_word(segment, postings)
            self._automaton.make_automaton()
        return self._automaton

    def _likely_starts(self, normalized: str) -> dict[int, set[int]]:
        """Return each item's candidate start word offsets, assuming no edits before the matched segment."""
        starts = defaultdict(set)
        position = 0
        word_offset = 0
        for trailing_space, postings in self._pieces().iter(normalized):
            word_offset += normalized.count(" ", position, trailing_space)
            position = trailing_space
            for item_index, segment_end in postings:
                starts[item_index].add(word_offset - segment_end)
        return starts

    def _verified(
        self, normalized: str, candidates: dict[int, set[int]]
    ) -> Iterator[Leak]:
        """Verify the candidates by edit distance and yield the confirmed leaks with word offsets."""
        words = Words(normalized)
        for item_index, starts in candidates.items():
            item_id, item_text, whole = self._items[item_index]
            pattern = item_text.split()
            if _length_in_words(pattern) < MIN_WORDS and len(words) > len(pattern):
                continue
            max_edits = self._budget(pattern)
            for lo, hi in merge_ranges(
                [
                    (max(0, start - max_edits), start + len(pattern) + max_edits)
                    for start in starts
                ]
            ):
                if match := _find_closest_span(pattern, words[lo:hi], max_edits):
                    distance, start, end = match
                    yield Leak(lo + start, lo + end, item_id, distance, whole)

    def __call__(self, text: str) -> list[Leak]:
        normalized = self._folder.fold(text)
        candidates = self._likely_starts(normalized) if self._items else None
        if not candidates or not (
            leaks := list(self._verified(normalized, candidates))
        ):
            return []
        whole_item_ranges = RangeIndex(leak[:2] for leak in leaks if leak.whole)
        spans = self._folder.word_spans(text)
        return [
            leak._replace(
                start=int(spans[leak.start, 0]), end=int(spans[leak.end - 1, 1])
            )
            for leak in leaks
            if leak.whole or not whole_item_ranges.overlaps(leak.start, leak.end)
        ]


def _iter_item_blocks(
    items: DataFrame, block_characters: int
) -> Iterator[list[tuple[object, str]]]:
    """Yield all items in one or more blocks. Only a single-item block can exceed ``block_characters``."""
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 0
    block, current_chars = [], 0
    for item_id, text in items.repartition(
        total_chars // block_characters + 1
    ).toLocalIterator():
        if block and current_chars + len(text) > block_characters:
            yield block
            block, current_chars = [], 0
        block.append((item_id, text))
        current_chars += len(text)
    yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    line_words: int | None = LINE_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    output_col: str = "leaks",
) -> DataFrame:
    """Add a sorted array of the benchmark items found in each text, as structs with the fields of ``Leak``.

    An item of ``n`` words may differ by up to ``floor(error_rate * n)`` word edits, so short items must match exactly.
    Among overlapping or adjacent occurrences of an item, only the best match is reported. Offsets are in code points,
    with an exclusive end. Upstream cleaning may have removed lines from a leak, so each line of at least ``line_words``
    words is also searched as a separate item. In scripts without spaces, such as Chinese and Thai, edits are counted
    per character.

    Items are sent to tasks in blocks of at most ``block_characters``. The first block is searched inline, without a
    shuffle. Each additional block requires another scan of the texts, and its results are joined back.

    Null and empty texts have no leaks, and items with no words never match; see also ``MIN_WORDS``. Items are
    deduplicated, and their ids may be null. Rows are evaluated independently, so duplicate rows are preserved and empty
    input stays empty. An existing column named ``output_col`` is replaced.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    item_text = make_valid_utf8(column(item_text_col).cast("string"))
    items = (
        benchmark.select(column(item_id_col).alias("id"), item_text.alias("text"))
        .filter("text != ''")
        .distinct()
    )
    leaks_type = f"array<struct<start: int, end: int, item_id: {items.dtypes[0][1]}, distance: int, whole: boolean>>"

    def search_block(block: list[tuple[object, str]]) -> Column:
        return make_text_udf(LeakFinder(block, error_rate, line_words), leaks_type)(
            column(text_col)
        )

    blocks = _iter_item_blocks(items, block_characters)
    leaks = search_block(next(blocks))
    join_key = unused_column_name(docs, "text_digest")
    extra_col = unused_column_name(docs, "further_leaks")
    digest = unhex(sha2(column(text_col), 256)).alias(join_key)
    scans = (
        docs.select(digest, search_block(block).alias(extra_col)).filter(
            size(extra_col) > 0
        )
        for block in blocks
    )
    if extra_leaks := [stage(scan.distinct(), "leaks") for scan in scans]:
        by_text = (
            union_all(extra_leaks)
            .groupBy(join_key)
            .agg(flatten(collect_list(extra_col)).alias(extra_col))
        )
        docs = docs.select("*", digest).join(by_text, join_key, "left")
        leaks = concat(leaks, coalesce(extra_col, array().cast(leaks_type)))
    return docs.withColumn(output_col, sort_array(array_distinct(leaks))).drop(
        join_key, extra_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a benchmark item, leaving the rest unchanged."""
    leaks_col = unused_column_name(docs, "leaks")
    with_leaks = find_leaks(
        docs, benchmark, error_rate, text_col=text_col, output_col=leaks_col
    )
    return with_leaks.filter(size(leaks_col) == 0).drop(leaks_col)
