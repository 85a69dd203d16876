"""Helpers for the labeled text spans produced by the PII and secret scanners."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    make_valid_utf8,
    size,
    transform,
    when,
)

from docshred.llm.text import merge_ranges

# Offsets are zero-based code point indices, and the end is exclusive. A base span is one matched by a fixed rule.
SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)


class RangeIndex:
    """An index for fast overlap and containment queries against a fixed set of ranges."""

    def __init__(self, ranges: Iterable[tuple[int, int]]):
        self._ranges = merge_ranges(list(ranges))

    def _first_ending_after(self, position: int) -> list[tuple[int, int]]:
        index = bisect_right(self._ranges, position, key=lambda bounds: bounds[1])
        return self._ranges[index : index + 1]

    def overlaps(self, start: int, end: int) -> bool:
        return any(
            range_start < end for range_start, _ in self._first_ending_after(start)
        )

    def contains(self, start: int, end: int) -> bool:
        return any(
            range_start <= start and end <= range_end
            for range_start, range_end in self._first_ending_after(start)
        )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged and use the first span's kind."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            [
                _redact_text(doc.as_py(), doc_spans.as_py()) if doc.is_valid else None
                for doc, doc_spans in pairs
            ],
            "string",
        )

    text_to_redact = when(size(spans) > 0, make_valid_utf8(text))
    return coalesce(arrow_udf(redact_batch, "string")(text_to_redact, spans), text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
