"""Executor-side helpers shared by the corpus operators: splitting long texts into blocks and normalizing words."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np

BLOCK_LENGTH = 1 << 17
SPACE = ord(" ")
# Half-open code point ranges of the scripts that are written without spaces between words.
UNSPACED_SCRIPTS = {
    "Thai and Lao": (0x0E00, 0x0F00),
    "Myanmar": (0x1000, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "Hiragana and Katakana": (0x3040, 0x3100),
    "Han": (0x3400, 0xA000),
    "Han, compatibility forms": (0xF900, 0xFB00),
    "Han, supplementary planes": (0x20000, 0x40000),
}
_UNSPACED_EDGES = np.array(list(UNSPACED_SCRIPTS.values()), "<u4").ravel()


def is_unspaced(code_points: np.ndarray | list[int]) -> np.ndarray:
    """Return a boolean mask of the code points that belong to one of the ``UNSPACED_SCRIPTS``."""
    return _UNSPACED_EDGES.searchsorted(code_points, side="right") % 2 == 1


def split_into_blocks[Text: (str, bytes)](
    text: Text, length: int = BLOCK_LENGTH
) -> Iterator[Text]:
    """Split the text at whitespace into blocks of roughly ``length`` to keep intermediate arrays small."""
    whitespace = re.compile(r"\s" if isinstance(text, str) else rb"\s")
    start = 0
    while start < len(text):
        match = whitespace.search(text, start + length)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end


class WordNormalizer:
    """Normalizes text to lowercase words so that comparisons ignore case, punctuation and whitespace.

    A word is a run of characters whose Unicode category starts with one of ``categories``: by default letters,
    marks and numbers. Characters are mapped through a lazily populated lookup table.
    With ``split_unspaced``, each character of the ``UNSPACED_SCRIPTS`` is treated as a separate word.
    """

    def __init__(self, categories: str = "LMN", split_unspaced: bool = False):
        self._categories = categories
        self._split_unspaced = split_unspaced
        self._table = None

    def _fold_character(self, character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in self._categories
            else SPACE
        )

    def _padded(self, text: str) -> np.ndarray:
        """Return one normalized code point per input code point, padded with a space on each side."""
        if self._table is None:
            self._table = np.zeros(sys.maxunicode + 1, "<u4")
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        normalized = self._table.take(code_points)
        if not normalized.all():
            uncached = np.unique(code_points[normalized == 0])
            self._table[uncached] = [
                self._fold_character(chr(code_point))
                for code_point in uncached.tolist()
            ]
            normalized = self._table.take(code_points)
        return normalized

    def _joints(self, normalized: np.ndarray) -> np.ndarray:
        """Return the positions of word boundaries that have no separating space."""
        if not self._split_unspaced or normalized.max() < _UNSPACED_EDGES[0]:
            return np.empty(0, np.intp)
        unspaced = is_unspaced(normalized)
        in_word = normalized != SPACE
        return 1 + np.flatnonzero(
            in_word[:-1] & in_word[1:] & (unspaced[:-1] | unspaced[1:])
        )

    def code_points(self, text: str) -> np.ndarray:
        """Return the normalized code points, with exactly one space before, between and after the words."""
        normalized = self._padded(text)
        mask = normalized != SPACE
        mask[1:] |= mask[:-1].copy()
        mask[0] = True
        words = normalized[mask]
        return (
            np.insert(words, boundaries, SPACE)
            if len(boundaries := self._joints(words))
            else words
        )

    def fold(self, text: str) -> str:
        """Return the normalized text from ``code_points`` as a string."""
        return " " + "".join(
            self.code_points(block)[1:].tobytes().decode("utf-32-le")
            for block in split_into_blocks(text)
        )

    def word_spans(self, text: str) -> np.ndarray:
        """Return each normalized word's start and exclusive end in the original text, as code point offsets."""
        boundaries, offset = [np.empty(0, np.intp)], 0
        for block in split_into_blocks(text):
            normalized = self._padded(block)
            boundaries += [
                offset + np.flatnonzero(np.diff(normalized != SPACE)),
                offset + self._joints(normalized).repeat(2) - 1,
            ]
            offset += len(block)
        return np.sort(np.concatenate(boundaries)).reshape(-1, 2)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_table": None}


class Words:
    """A lazy view of the words in a normalized text. Only requested slices are decoded to Python strings."""

    def __init__(self, normalized: str):
        self._data = normalized.encode()
        self._spaces = np.flatnonzero(np.frombuffer(self._data, np.uint8) == SPACE)

    def __len__(self) -> int:
        return len(self._spaces) - 1

    def __getitem__(self, index: slice) -> list[str]:
        start, end, _ = index.indices(len(self))
        return self._data[self._spaces[start] : self._spaces[end]].decode().split()


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ranges and return them sorted."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
