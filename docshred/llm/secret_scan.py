"""Detect credentials in text using regex rules and sliding-window Shannon entropy over long strings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import DataFrame

from docshred.llm.rows import column, make_text_udf
from docshred.llm.spans import SPANS_TYPE, RangeIndex
from docshred.llm.text import merge_ranges

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Each base rule is a pattern and the minimum length of its last capture group.
BASE_RULES = {
    "assign": (
        re.compile(
            rf"""({_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
_BASE_CUE = rf"""(?i:{_KEYWORDS})["']? *[:=]|AKIA|[0-9a-f]{{24}}"""
_CONTEXT_LENGTH = 24
_FIXED_POINT = 1 << 32


@dataclass(frozen=True)
class CharacterClass:
    """A character set used in secrets, with its window size and entropy threshold in bits per character."""

    characters: str
    window: int
    min_entropy: float


# Narrowest first. Each threshold is slightly below the typical entropy of a random window over that character set.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=20, min_entropy=3.0),
    CharacterClass("0-9A-Z", window=20, min_entropy=3.6),
    CharacterClass("0-9a-z", window=20, min_entropy=3.7),
    CharacterClass(r"0-9A-Za-z+/_\-", window=20, min_entropy=3.9),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress high-entropy false positives by matching the whole value or the text just before it."""

    values: Sequence[str] = (
        r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
        r"(?:(?:[A-Z]?[a-z]++|[A-Z]++)?+[0-9]*+(?:[+/_-]++|$))++",
        r"(?i).*(?:example|sample|dummy|placeholder|changeme|abcdefgh|01234567|12345678).*",
        r"sha(?:1|256|384|512)-.*",
    )
    """The defaults match UUIDs, paths or names made of words and numbers, placeholders, and prefixed hashes."""
    contexts: Sequence[str] = (
        r"(?i)\b(?:commit|checksum|digest|etag|integrity|md5|sha-?[0-9]+)\W{1,4}",
        r";base64,",
    )
    """The defaults match the text preceding public hashes and inline media."""
    hump_length: float = 3.6
    """Minimum average length of the words and numbers in a camel-case string for it to count as a code identifier."""

    def allows(self, value: str, prefix: str) -> bool:
        value_matches = (re.fullmatch(pattern, value) for pattern in self.values)
        return any(value_matches) or any(
            re.search(pattern + r"\Z", prefix) for pattern in self.contexts
        )

    def is_identifier(self, value: str) -> bool:
        tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", value)
        is_camel_case = sum(map(str.islower, value)) > sum(map(str.isupper, value)) > 1
        return is_camel_case and sum(map(len, tokens)) >= self.hump_length * len(tokens)


def window_entropies(symbols: str, window: int) -> Iterator[float]:
    """Yield the entropy in bits per character of each full window, left to right, in constant time per window.

    Only two terms of the ``count * log2(count)`` sum change as the window slides. The sum is stored as a fixed-point
    integer to avoid floating-point drift.
    """
    terms = [
        0,
        *(round(count * log2(count) * _FIXED_POINT) for count in range(1, window + 1)),
    ]
    counts = dict.fromkeys(symbols, 0)
    total = 0
    max_entropy = log2(window)
    for end, incoming in enumerate(symbols, 1):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if end >= window:
            yield max_entropy - total / (window * _FIXED_POINT)
            outgoing = symbols[end - window]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1


def _high_entropy_ranges(
    candidate: str, char_class: CharacterClass
) -> Iterator[tuple[int, int, float]]:
    """Merge the windows that reach the entropy threshold and yield each range's start, end and peak entropy.

    A range less than one window from either end of its character run is extended to that end, so that no part of a
    secret is left unredacted.
    """
    window = char_class.window
    for run in re.finditer(f"[{char_class.characters}]{{{window},}}", candidate):
        ranges = []
        for start, entropy in enumerate(window_entropies(run[0], window), run.start()):
            if entropy < char_class.min_entropy:
                continue
            range_start, _, peak = (
                ranges.pop()
                if ranges and start <= ranges[-1][1]
                else (start, start, entropy)
            )
            ranges.append((range_start, start + window, max(peak, entropy)))
        for start, end, peak in ranges:
            near_start = start - run.start() < window
            near_end = run.end() - end < window
            yield run.start() if near_start else start, (
                run.end() if near_end else end
            ), peak


class SecretScanner:
    """Callable that returns the spans of all secrets detected in a text."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allowed: AllowList = AllowList(),
    ):
        self._classes, self._allowed = classes, allowed
        characters = "".join(c.characters for c in classes)
        min_window = min(c.window for c in classes)
        self._candidates = re.compile(f"[{characters}]{{{min_window},}}")
        self.cue = f"{_BASE_CUE}|{self._candidates.pattern}"

    def _random_spans(self, text: str, base_ranges: RangeIndex) -> Iterator[tuple]:
        for candidate in self._candidates.finditer(text):
            value, offset = candidate[0], candidate.start()
            if self._allowed.allows(
                value, text[max(0, offset - _CONTEXT_LENGTH) : offset]
            ):
                continue
            ranges = sorted(
                span for c in self._classes for span in _high_entropy_ranges(value, c)
            )[::-1]
            for start, end in merge_ranges([(start, end) for start, end, _ in ranges]):
                peak = 0.0
                while ranges and ranges[-1][0] < end:
                    peak = max(peak, ranges.pop()[2])
                if not (
                    base_ranges.contains(offset + start, offset + end)
                    or self._allowed.is_identifier(value[start:end])
                ):
                    yield "entropy", offset + start, offset + end, False, peak

    def __call__(self, text: str) -> list[tuple]:
        base_spans = [
            (kind, *match.span(), True, None)
            for kind, (pattern, min_length) in BASE_RULES.items()
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        entropy_spans = self._random_spans(
            text, RangeIndex((start, end) for _, start, end, *_ in base_spans)
        )
        return sorted([*base_spans, *entropy_spans], key=lambda span: span[1])


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add a column of secret spans, sorted by start offset, for use with ``spans.redact``. Requires no shuffle.

    Base spans are matches of ``BASE_RULES``: values assigned to a credential keyword, access key ids and long hex
    strings. They are always reported. ``entropy`` spans are added for high-entropy substrings that are neither inside
    a base span nor suppressed by ``allowed``. Their score is the peak entropy in bits per character.

    Texts are scanned in full, in linear time, and null or empty texts yield no spans. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. An existing ``output_col`` column is replaced.
    """
    scanner = SecretScanner(classes, allowed)
    return docs.withColumn(
        output_col, make_text_udf(scanner, SPANS_TYPE, scanner.cue)(column(text_col))
    )
