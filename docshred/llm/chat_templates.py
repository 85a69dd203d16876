"""Chat templates that delimit turns with markers and escape their control strings to prevent marker injection."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class MarkerTemplate:
    """Renders ``opening``, then each turn using the pattern for its role, falling back to ``other``.

    Every pattern contains ``{text}``, and ``other`` also contains ``{role}`` before it. ``controls`` are the strings
    that the patterns use to delimit turns. When one appears in a text or role, its first character is escaped as a
    numeric entity such as ``&#60;``, as is any ampersand that could be mistaken for the start of an entity.
    """

    def __init__(
        self,
        opening: str,
        patterns: Mapping[str, str],
        other: str,
        controls: Sequence[str],
    ):
        self._opening = opening
        self._patterns = dict(patterns)
        self._other = other
        self._controls = controls
        self._unsafe = re.compile(
            "|".join(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in ("&#", *controls)
            )
        )
        self._readers = [
            (role, self._reader(pattern))
            for role, pattern in [*patterns.items(), (None, other)]
        ]

    @staticmethod
    def _reader(pattern: str) -> re.Pattern:
        return re.compile(
            re.sub(r"\\\{(role|text)\\\}", r"(?P<\1>.*?)", re.escape(pattern)),
            re.DOTALL,
        )

    def escape(self, text: str) -> str:
        return self._unsafe.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def render(self, turns: Sequence[Turn]) -> str:
        """Render a conversation whose roles and texts are already escaped."""
        rendered = (
            self._patterns.get(role, self._other).format(role=role, text=text)
            for role, text in turns
        )
        return self._opening + "".join(rendered)

    def _turn_at(self, formatted: str, position: int) -> tuple[Turn, int]:
        for role, regex in self._readers:
            match = regex.match(formatted, position)
            if match and not any(
                control in group
                for group in match.groups()
                for control in self._controls
            ):
                role = self.unescape(match["role"]) if role is None else role
                return Turn(role, self.unescape(match["text"])), match.end()
        raise ValueError(f"no turn starts at position {position}")

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation, or a part aligned to turn boundaries, into its original turns."""
        turns = []
        position = len(self._opening) if formatted.startswith(self._opening) else 0
        while position < len(formatted):
            turn, position = self._turn_at(formatted, position)
            turns.append(turn)
        return turns


INSTRUCTION = MarkerTemplate(
    opening="<s>",
    patterns={
        "system": "[SYS] {text} [/SYS]",
        "user": "[INST] {text} [/INST]",
        "assistant": " {text}</s>",
    },
    other="[ROLE]{role}[/ROLE] {text} [/TURN]",
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
)

CHATML = MarkerTemplate(
    opening="",
    patterns={
        role: f"<|im_start|>{role}\n{{text}}<|im_end|>\n"
        for role in ("system", "user", "assistant", "tool")
    },
    other="<|im_start|>{role}<|im_sep|>{text}<|im_end|>\n",
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)
