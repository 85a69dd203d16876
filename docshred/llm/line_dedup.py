"""Deduplicate runs of lines across the corpus using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum (Bjørner, Blass
and Gurevich, "Content-dependent chunking for differential compression, the local maximum approach", 2010). A boundary
depends only on nearby lines, so a repeated passage is split the same way wherever it appears. Chunk hashes identify
duplicate candidates. A chunk is removed only after a byte-for-byte comparison with its first occurrence, which is kept.
The match is then extended line by line in both directions to cover passage edges that share a chunk with other text.

A passage with few lines may not contain two boundaries. Each minimal passage of a given word count therefore also
yields an *anchor*: the lines with the lowest rolling hash in that passage (Schleimer, Wilkerson and Aiken, "Winnowing",
SIGMOD 2003). The anchor chunk depends only on the passage, and neighboring passages usually share it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from docshred.llm.rows import make_bytes_udf, column, document_key, unused_column_name
from docshred.llm.text import merge_ranges
from docshred.operators.relate import lookup_join
from docshred.workspace import stage, staged

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64
_CHUNKS_TYPE = "array<struct<hash: long, start: int, end: int>>"
# First occurrences are fetched in pages so that neighboring chunks share their bytes and margins.
_PAGE_BYTES = 4096
_PAGE_TYPE = pa.struct(
    [("page", pa.int64()), ("origin", pa.int32()), ("bytes", pa.binary())]
)
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("runs", pa.int32()), ("lines", pa.int32())]
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Lines end at LF; blank lines are not counted but are included in the enclosing chunk."""

    window: int = 2
    """Rolling hash window size, in lines."""
    min_lines: int = 2
    """Minimum distance between boundaries. Chunks have ``2 * min_lines - 1`` lines on average."""
    max_lines: int = 32
    """A boundary is forced after this many lines without one, e.g. in a run of identical lines."""
    min_bytes: int = 40
    """Minimum chunk size. Shorter chunks, such as two closing brackets, repeat by chance and are ignored."""
    passage_words: int | None = 50
    """Any run of lines with more words than this contains a chunk, regardless of context. None disables anchors."""
    margin_bytes: int = 512
    """How far a match can be extended, by whole lines, on either side of a duplicate chunk."""
    digest: Callable[[bytes], int] = xxh3_64_intdigest
    """Unsigned 64-bit hash function used to join chunks to their first occurrence."""

    def __post_init__(self):
        if self.window < 1 or not 2 <= self.min_lines <= self.max_lines:
            raise ValueError(
                "window must be positive, and min_lines between 2 and max_lines"
            )

    def _rolling_hashes(self, lines: list[bytes]) -> Iterator[int]:
        hashes = [0] * self.window + [xxh3_64_intdigest(line) for line in lines]
        outgoing_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        rolling_hash = 0
        for outgoing, incoming in zip(hashes, hashes[self.window :]):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * outgoing_weight
            ) % _HASH_MODULUS
            yield rolling_hash

    def boundaries(self, lines: list[bytes]) -> list[int]:
        """Return chunk boundaries as line offsets from 0 to ``len(lines)``, or ``[]`` if there are too few lines."""
        if len(lines) < self.min_lines:
            return []
        hashes = list(self._rolling_hashes(lines))
        radius = self.min_lines - 1
        offsets = [0]
        for i in range(radius, len(lines) - self.min_lines):
            neighbors = hashes[i - radius : i] + hashes[i + 1 : i + 1 + radius]
            chunk_length = i + 1 - offsets[-1]
            if (
                chunk_length >= self.max_lines
                or chunk_length >= self.min_lines
                and hashes[i] < min(neighbors)
            ):
                offsets.append(i + 1)
        return [*offsets, len(lines)]

    def _shortest_passages(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield line ranges that exceed ``passage_words`` words, but would not without their first or last line."""
        word_counts = [len(line.split(None, self.passage_words)) for line in lines]
        start = 0
        window_words = 0
        for end, count in enumerate(word_counts, 1):
            window_words += count
            if window_words > self.passage_words:
                while window_words > self.passage_words:
                    start, window_words = start + 1, window_words - word_counts[start]
                yield start - 1, end

    def anchors(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield each minimal passage's anchor line range, expanded within the passage to the minimum chunk size."""
        if self.passage_words is None:
            return
        hashes = list(self._rolling_hashes(lines))
        offsets = list(accumulate(map(len, lines), initial=0))
        prev_start, prev_lines = -1, None
        for passage_start, passage_end in self._shortest_passages(lines):
            reversed_hashes = hashes[
                min(passage_start + self.window, passage_end) - 1 : passage_end
            ][::-1]
            end = passage_end - reversed_hashes.index(min(reversed_hashes))
            start = max(passage_start, end - self.window)
            end = min(
                passage_end,
                max(
                    end,
                    start + self.min_lines,
                    bisect_left(offsets, offsets[start] + self.min_bytes),
                ),
            )
            start = max(
                passage_start,
                min(
                    start,
                    end - self.min_lines,
                    bisect_right(offsets, offsets[end] - self.min_bytes) - 1,
                ),
            )
            if prev_start < passage_start or lines[start:end] != prev_lines:
                prev_start, prev_lines = start, lines[start:end]
                yield start, end

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the hash, start byte and exclusive end byte of each removable chunk, without its trailing newline."""
        all_lines = text.split(b"\n")
        offsets = accumulate((len(line) + 1 for line in all_lines), initial=0)
        non_blank = [
            (start, start + len(line), line)
            for start, line in zip(offsets, all_lines)
            if line.strip()
        ]
        lines = [line for *_, line in non_blank]
        line_ranges = sorted({*pairwise(self.boundaries(lines)), *self.anchors(lines)})
        byte_ranges = [
            (non_blank[start_line][0], non_blank[end_line - 1][1])
            for start_line, end_line in line_ranges
        ]
        eligible_ranges = [
            (start, end) for start, end in byte_ranges if end - start >= self.min_bytes
        ]
        return [
            (self.digest(text[start:end]) - _HASH_MODULUS // 2, start, end)
            for start, end in eligible_ranges
        ]


def _find_duplicate_ranges(
    padded_text: bytes, candidate: dict, margin: int
) -> Iterator[tuple[int, int]]:
    """Yield the byte ranges of chunks that match their first occurrence, extended over adjacent matching lines.

    Each range runs from newline to newline. ``padded_text`` is the text with a newline added at both ends.
    The candidate's ``original`` bytes align with it at ``offset``.
    """
    original = candidate["original"]
    offset = candidate["offset"]

    def matches_original(start: int, end: int) -> bool:
        return (
            start >= offset
            and padded_text[start : end + 1]
            == original[start - offset : end + 1 - offset]
        )

    chunks = ((chunk["start"], chunk["end"] + 1) for chunk in candidate["chunks"])
    for start, end in merge_ranges(
        [chunk for chunk in chunks if matches_original(*chunk)]
    ):
        search_start = max(0, start - margin)
        search_end = end + 1 + margin
        while (
            prev_newline := padded_text.rfind(b"\n", search_start, start)
        ) >= 0 and matches_original(prev_newline, start):
            start = prev_newline
        while (
            next_newline := padded_text.find(b"\n", end + 1, search_end)
        ) >= 0 and matches_original(end, next_newline):
            end = next_newline
        yield start, end


def _remove_duplicate_ranges(
    text: bytes, candidates: list[dict], margin: int
) -> tuple[bytes, int, int]:
    """Remove verified duplicates, returning the remaining text and the number of runs and lines removed."""
    padded_text = b"\n" + text + b"\n"
    runs = merge_ranges(
        [
            span
            for candidate in candidates
            for span in _find_duplicate_ranges(padded_text, candidate, margin)
        ]
    )
    offsets = [0, *(offset for run in runs for offset in run), len(padded_text) - 1]
    deduplicated = b"".join(
        padded_text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        deduplicated[1:],
        len(runs),
        text.count(b"\n") + 1 - deduplicated.count(b"\n"),
    )


def _deduplicate_text(text: Column, candidates: Column, margin: int) -> Column:
    """Apply ``_remove_duplicate_ranges`` as an Arrow UDF. Texts without candidates stay in the JVM and yield null."""

    def deduplicate_batch(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for i in pc.indices_nonzero(texts.is_valid()).to_pylist():
            results[i] = _remove_duplicate_ranges(
                texts[i].as_py(), candidate_lists[i].as_py(), margin
            )
        return pa.array(results, _DEDUP_RESULT_TYPE)

    dedup_udf = arrow_udf(
        deduplicate_batch, "struct<text: binary, runs: int, lines: int>"
    ).asNondeterministic()
    return dedup_udf(when(candidates.isNotNull(), text.cast("binary")), candidates)


def _find_first_occurrences(chunks: DataFrame) -> DataFrame:
    """Return the ``hash`` and earliest location (``first``) of each chunk that occurs in multiple locations."""
    occurrences = chunks.groupBy("hash").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return occurrences.filter(col("first") != col("last")).select("hash", "first")


def _group_repeated_chunks(
    chunks: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Group repeated ``chunks`` per ``key`` by the document (``holder``) and ``page`` of their first occurrence.

    The first occurrences lie between ``start`` and ``end``, offset from the repeats by ``shift`` bytes.
    A fully duplicated text produces one row per page.
    """
    repeats = lookup_join(chunks, first_occurrences, "hash").filter(
        col("place") != col("first")
    )
    page = xxhash64("first.key", floor(col("first.start") / _PAGE_BYTES)).alias("page")
    shift = (col("first.start") - col("place.start")).alias("shift")
    return repeats.groupBy(
        col("place.key").alias("key"), col("first.key").alias("holder"), page, shift
    ).agg(
        sort_array(collect_set(struct("place.start", "place.end"))).alias("chunks"),
        F.min("first.start").alias("start"),
        F.max("first.end").alias("end"),
    )


def _extract_pages(
    keyed_docs: DataFrame,
    key_col: str,
    text_col: str,
    repeated_chunks: DataFrame,
    margin: int,
) -> DataFrame:
    """Return the ``bytes`` of each ``page`` needed to verify repeats, and their ``origin`` in the newline-padded text.

    The join uses all columns, like the final deduplication join, so Spark can reuse one document shuffle for both.
    """
    ranges_col = unused_column_name(keyed_docs, "wanted")
    ranges = repeated_chunks.groupBy("holder", "page").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    ranges_agg = collect_list(struct("page", "start", "end")).alias(ranges_col)
    source_docs = keyed_docs.join(
        ranges.groupBy(col("holder").alias(key_col)).agg(ranges_agg), key_col
    )
    aliases = {text_col.lower(): "text", ranges_col: "wanted"}
    source_docs = source_docs.toDF(
        *(
            aliases.get(name.lower(), f"other_{i}")
            for i, name in enumerate(source_docs.columns)
        )
    )

    def slice_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = []
            for text, page_ranges in zip(
                batch["text"].cast(pa.large_binary()), batch["wanted"]
            ):
                padded_text = b"\n" + text.as_py() + b"\n"
                for page in page_ranges.as_py():
                    origin = max(0, page["start"] - margin)
                    pages.append(
                        (
                            page["page"],
                            origin,
                            padded_text[origin : page["end"] + 2 + margin],
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pages, _PAGE_TYPE))

    return source_docs.mapInArrow(
        slice_pages, "page long, origin int, bytes binary"
    ).dropDuplicates(["page"])


def _build_duplicate_candidates(
    repeated_chunks: DataFrame, pages: DataFrame, margin: int
) -> DataFrame:
    """Collect the repeated chunk groups per ``key``, each with the bytes of its first occurrence plus margins."""
    start = greatest(col("start") - margin, lit(0))
    end = col("end") + 2 + margin
    original = substr("bytes", start - col("origin") + 1, end - start).alias("original")
    candidate = struct("chunks", (start - col("shift")).alias("offset"), original)
    return (
        lookup_join(repeated_chunks, pages, "page")
        .groupBy("key")
        .agg(collect_list(candidate))
    )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "removed",
) -> DataFrame:
    """Remove duplicate chunks from each text and add a struct counting the ``runs``, ``lines`` and ``bytes`` removed.

    The earliest occurrence in the document with the lowest id (nulls first) is kept, so every distinct line remains
    somewhere in the corpus. Repeated runs of lines with more than ``passage_words`` words are always detected; shorter
    ones may not contain a complete chunk. A hash collision never causes a removal. The documents are shuffled once.
    Candidates are found by aggregating on hashes, and skewed joins on a hash can be split, so a chunk may occur in any
    fraction of the documents.

    No rows are dropped. Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the
    same id and text are treated as one document and get the same result. Other columns are preserved, but an existing
    ``output_col`` column is replaced. Empty input gives empty output.
    """
    text = column(text_col)
    chunk_udf = make_bytes_udf(chunking.chunks, _CHUNKS_TYPE)
    chunked_docs = docs.select(
        document_key(id_col, text_col).alias("key"), chunk_udf(text).alias("chunks")
    )
    location = struct("key", "start", "end").alias("place")
    with staged(
        chunked_docs.select("key", inline("chunks")).select("hash", location), "chunks"
    ) as chunks:
        repeated_chunks = stage(
            _group_repeated_chunks(chunks, _find_first_occurrences(chunks)), "echoes"
        )

    key_col, candidates_col, result_col = (
        unused_column_name(docs, name) for name in ("key", "suspects", "rewritten")
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    margin = chunking.margin_bytes
    candidates = _build_duplicate_candidates(
        repeated_chunks,
        _extract_pages(keyed_docs, key_col, text_col, repeated_chunks, margin),
        margin,
    ).toDF(key_col, candidates_col)
    deduplicated = keyed_docs.join(candidates, key_col, "left").withColumn(
        result_col, _deduplicate_text(text, col(candidates_col), margin)
    )
    result = col(result_col)
    counts = {
        "runs": result.runs,
        "lines": result.lines,
        "bytes": octet_length(text) - octet_length(result.text),
    }
    removal_stats = struct(
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items())
    )
    updated_columns = {
        text_col: coalesce(result.text.cast("string"), text),
        output_col: removal_stats,
    }
    return deduplicated.withColumns(updated_columns).drop(
        key_col, candidates_col, result_col
    )
