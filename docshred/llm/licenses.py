"""Find license texts and notices by conditional compression.

A block of text shrinks most when the compressor already knows what it says. So each candidate block is compressed once
alone and once with each template as a raw Zstandard dictionary, and the templates are ranked by the bytes they save.
One word can turn a license into another, which compression hardly sees, so the winners are then compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import batched, pairwise
from math import ceil
from typing import NamedTuple

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
)

from docshred.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from docshred.llm.rows import column, make_text_udf
from docshred.llm.spans import RangeIndex
from docshred.llm.text import WordNormalizer, Words, merge_ranges

FAMILIES = ("permissive", "copyleft", "restricted", "proprietary")

# The beginnings of words and phrases that make the text around them a candidate.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "damages",
    "public domain",
    "free software",
    "this software",
    "creative commons",
    "cc by",
    "cc0",
)
# Words that change what a license allows when they are added or left out.
DECISIVE_WORDS = frozenset(
    "no not non nor never neither without except unless only commercial noncommercial prohibited forbidden".split()
)
FINDINGS_TYPE = """array<struct<
    start: int, end: int, license: string, family: string, wording: string, reduction: double, similarity: double,
    differences: array<struct<expected: string, found: string>>>>"""

MAX_CANDIDATES = 10
MIN_REDUCTION = 0.2
# Templates of fewer words are notices. They are tried on tight blocks, as the compressor skims long unknown text.
NOTICE_WORDS = 20
# Negative levels store literals as they are, so a size reduction comes from matches and not from entropy coding.
_COMPRESSION_LEVEL = -1
# Zstandard looks for no match in the last bytes of a text or a dictionary.
_PADDING = 8


class Finding(NamedTuple):
    first_word: int
    end_word: int
    license: str
    family: str
    wording: str
    reduction: float
    similarity: float
    differences: list[tuple[str, str]]

    @property
    def explained_words(self) -> float:
        """Its length, less a share for its differences. That is at most the length of its template."""
        return (self.end_word - self.first_word) * (2 * self.similarity - 1)


def _make_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    known = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, known)


def _select_densest_matches(matches: list[Match]) -> list[Match]:
    """The consecutive matches whose words most outnumber the foreign words between them. This sheds stray ones."""
    best, best_gain, first, gain = [], 0, 0, 0
    for place, match in enumerate(matches):
        gain -= match.b - matches[place - 1].b - matches[place - 1].size if place else 0
        if gain < 0:
            first, gain = place, 0
        gain += match.size
        if gain > best_gain:
            best, best_gain = matches[first : place + 1], gain
    return best


def _join_padded(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _find_matches(expected: list[str], block: list[str]) -> list[Match]:
    """The runs of words that a template shares with a block. Most copies are verbatim, and need no alignment."""
    before, verbatim, _ = _join_padded(block).partition(_join_padded(expected))
    if verbatim:
        return [Match(0, before.count(" "), len(expected))]
    return _select_densest_matches(
        SequenceMatcher(None, expected, block, autojunk=False).get_matching_blocks()[
            :-1
        ]
    )


def _find_differences(
    expected: list[str], found: list[str], matches: list[Match]
) -> list[tuple[str, str]]:
    edged = [
        Match(0, matches[0].b, 0),
        *matches,
        Match(len(expected), matches[-1].b + matches[-1].size, 0),
    ]
    gaps = (
        (expected[one.a + one.size : two.a], found[one.b + one.size : two.b])
        for one, two in pairwise(edged)
    )
    return [
        (" ".join(missing), " ".join(added))
        for missing, added in gaps
        if missing or added
    ]


class TemplateMatcher:
    """Finds templates of similar length in folded text. Its compressors are made in the task, on first use."""

    def __init__(
        self, templates: Sequence[Template], cues: re.Pattern, min_similarity: float
    ):
        self._templates = templates
        self._cues = cues
        self._min_similarity = min_similarity
        self._folder = WordNormalizer()
        self._compressors = None
        self._at_best = None
        folded = [self._folder.fold(template.text) for template in templates]
        for template, text in zip(templates, folded):
            if not cues.search(text):
                raise ValueError(
                    f"a template of {template.license} holds no cue, so it could never be found"
                )
        self._words = [text.split() for text in folded]
        self._required = [
            list(map(self._folder.fold, template.required)) for template in templates
        ]
        # In words, with as many added as a finding may have: the longest template, and its longest way from a cue.
        stretch = 2 / min_similarity - 1
        legs = (leg for text in folded for leg in re.split(f"(?={cues.pattern})", text))
        self._longest = ceil(max(map(len, self._words)) * stretch)
        self._reach = ceil(max(len(leg.split()) for leg in legs) * stretch)

    def _savings(self, words: list[str], numbers: Sequence[int]) -> list[int]:
        data = " ".join(words).encode() + b" " * _PADDING
        alone = len(self._compressors[-1].compress(data))
        return [
            alone - len(self._compressors[number].compress(data)) for number in numbers
        ]

    def ranking(self, block: list[str]) -> list[tuple[int, float]]:
        """The numbers of the templates that shrink the block, best first, each with its reduction.

        The reduction is the bytes saved, as a share of those that the template saves on its own text.
        """
        if self._compressors is None:
            self._compressors = [
                _make_compressor(" ".join(words).encode() + bytes(_PADDING))
                for words in self._words
            ]
            self._compressors.append(_make_compressor())
            self._at_best = [
                self._savings(own, [number])[0]
                for number, own in enumerate(self._words)
            ]
        saved = self._savings(block, range(len(self._words)))
        reductions = [
            min(1.0, gain / max(1, best)) for gain, best in zip(saved, self._at_best)
        ]
        shrinking = [
            number
            for number, reduction in enumerate(reductions)
            if reduction >= MIN_REDUCTION
        ]
        shrinking.sort(key=lambda number: -saved[number] * reductions[number])
        return [(number, reductions[number]) for number in shrinking]

    def _has_required(self, words: list[str], number: int) -> bool:
        return all(phrase in _join_padded(words) for phrase in self._required[number])

    def _confirm(
        self, block: list[str], number: int, reduction: float
    ) -> Finding | None:
        template = self._templates[number]
        expected = self._words[number]
        if not (
            matches := self._has_required(block, number)
            and _find_matches(expected, block)
        ):
            return None
        first = matches[0].b
        end = matches[-1].b + matches[-1].size
        similarity = (
            2 * sum(match.size for match in matches) / (len(expected) + end - first)
        )
        if similarity < self._min_similarity or not self._has_required(
            block[first:end], number
        ):
            return None
        differences = _find_differences(expected, block, matches)
        changed = {
            word for sides in differences for side in sides for word in side.split()
        }
        denied = "not" in block[max(0, first - 2) : first]
        wording = (
            "altered"
            if denied or changed & DECISIVE_WORDS
            else "reworded" if differences else "exact"
        )
        return Finding(
            first,
            end,
            template.license,
            template.family,
            wording,
            reduction,
            similarity,
            differences,
        )

    def _best(self, words: Words, first: int, end: int) -> Finding | None:
        """Of the confirmed winners in a block of the words, the one that explains most of it.

        If none is confirmed, the next in rank get their turn.
        """
        block, best = words[first:end], None
        for winners in batched(self.ranking(block), MAX_CANDIDATES):
            for number, reduction in winners:
                may_win = not best or len(self._words[number]) > best.explained_words
                if may_win and (finding := self._confirm(block, number, reduction)):
                    best = (
                        finding
                        if not best or finding.explained_words > best.explained_words
                        else best
                    )
            if best:
                return best._replace(
                    first_word=first + best.first_word, end_word=first + best.end_word
                )
        return None

    def _regions(self, folded: str) -> list[tuple[int, int]]:
        """The ranges of words within reach of a cue."""
        ranges, position, word = [], 0, 0
        for cue in self._cues.finditer(folded):
            word += folded.count(" ", position, cue.start())
            position = cue.start()
            ranges.append((max(0, word - self._reach), word + self._reach))
        return merge_ranges(ranges)

    def findings(self, folded: str) -> Iterator[Finding]:
        """Work through each region in overlapping blocks. The words on either side of a finding are tried again."""
        words = Words(folded)
        pending = self._regions(folded)
        while pending:
            first, end = pending.pop()
            block_end = min(end, first + 3 * self._longest)
            has_cue = self._cues.search(" " + " ".join(words[first:block_end]))
            best = self._best(words, first, block_end) if has_cue else None
            if best and block_end < end and best.first_word > block_end - self._longest:
                # It may go on beyond the block, so look again with it in the middle.
                around = best.first_word - self._longest, min(
                    end, best.end_word + self._longest
                )
                best = self._best(words, *around) or best
            if best:
                yield best
                pending += [(first, best.first_word), (best.end_word, end)]
            elif block_end < end:
                pending.append((block_end - self._longest, end))


class LicenseScanner:
    """Lists the licenses of one text: full texts first, then the notices that are no part of one."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
        min_similarity: float = 0.8,
    ):
        self._folder = WordNormalizer()
        phrases = [self._folder.fold(cue).split() for cue in cues]
        in_folded_text = re.compile(" (?:" + "|".join(map(" ".join, phrases)) + ")")
        self.cue = (
            "(?i)" + "|".join(map("[^a-z0-9]+".join, phrases))
            if "".join(cues).isascii()
            else None
        )
        notices = [
            template
            for template in templates
            if len(template.text.split()) < NOTICE_WORDS
        ]
        groups = [
            template for template in templates if template not in notices
        ], notices
        self._matchers = [
            TemplateMatcher(group, in_folded_text, min_similarity)
            for group in groups
            if group
        ]

    def __call__(self, text: str) -> list[tuple]:
        folded, findings = self._folder.fold(text), []
        for matcher in self._matchers:
            known = RangeIndex(finding[:2] for finding in findings)
            findings += [
                finding
                for finding in matcher.findings(folded)
                if not known.overlaps(*finding[:2])
            ]
        spans = self._folder.word_spans(text) if findings else None
        return [
            (int(spans[first, 0]), int(spans[end - 1, 1]), *rest)
            for first, end, *rest in sorted(findings)
        ]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_similarity: float = 0.8,
    text_col: str = "text",
    output_col: str = "licenses",
) -> DataFrame:
    """Add the list of each text's licenses by position; see ``FINDINGS_TYPE``. Nothing is shuffled.

    Texts are compared as words, so case, punctuation, line breaks and comment marks do not matter. A finding needs
    ``min_similarity`` and its template's required phrases. Its ``wording`` is ``exact``, ``reworded``, or ``altered``
    if a decisive word differs or the notice is denied. Positions are code points, the end exclusive. Of templates that
    fit equally well, the earlier wins.

    Whole texts are read, and null or empty ones hold nothing. Each row is judged alone, so repeated rows and an empty
    table stay as they are. A column named ``output_col`` is replaced.
    """
    scanner = LicenseScanner(templates, cues, min_similarity=min_similarity)
    return docs.withColumn(
        output_col, make_text_udf(scanner, FINDINGS_TYPE, scanner.cue)(column(text_col))
    )


def strictest_family(licenses: Column) -> Column:
    """The most demanding family among a text's findings, or null if it has none.

    Altered terms count as restricted. Many licenses follow an "all rights reserved", so that counts only by itself.
    """
    order = array(*map(lit, FAMILIES))
    grants = F.filter(
        licenses, lambda finding: finding.license != ALL_RIGHTS_RESERVED.license
    )

    def strictness(finding: Column) -> Column:
        at_least = when(finding.wording == "altered", FAMILIES.index("restricted") + 1)
        return greatest(array_position(order, finding.family), at_least).cast("int")

    counted = when(size(grants) > 0, grants).otherwise(licenses)
    return get(order, array_max(transform(counted, strictness)) - 1)
