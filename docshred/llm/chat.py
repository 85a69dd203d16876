"""Format conversations for training with any chat template, and compute the span of each turn.

The template is treated as a black box from turns to text. It renders the first turn, the first two, and so on, and the
text appended to the previous output is the new turn's span. If the previous output is not a prefix of the new one, the
template *rewrites history*, for example by dropping earlier reasoning. This invalidates the spans found so far, and the
rewrite is reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    floor,
    greatest,
    lead,
    lit,
    make_valid_utf8,
    stack,
    struct,
    when,
)
from pyspark.sql.types import StructType

from docshred.llm.chat_templates import INSTRUCTION, Turn
from docshred.llm.rows import column, map_rows
from docshred.workspace import stage

PART_TURNS = 256
_BEFORE, _WITHIN, _AFTER = range(3)
_PART_SCHEMA = """part long, piece int, whole boolean, text string, rewritten_at int,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"""

_PROBE_TURNS = [
    Turn(role, f"turn {i}")
    for i, role in enumerate(["system", *["user", "assistant"] * PART_TURNS])
]

type Render = Callable[[Sequence[Turn]], str]


class TurnSpan(NamedTuple):
    """Offsets of a turn including its markers, and of its text if the template renders it contiguously."""

    start: int
    end: int
    text_start: int | None
    text_end: int | None


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )


def _find_text_span(
    render: Render, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int] | tuple[None, None]:
    """Locate a turn's text by re-rendering with a placeholder and matching the surrounding prefix and suffix."""
    placeholder = "PROBE0END"
    while placeholder in output:
        placeholder = f"PROBE{sha256((placeholder + output).encode()).hexdigest()}END"
    probe_output = render(
        [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
    )
    prefix, found, suffix = probe_output.partition(placeholder)
    if found and output.startswith(prefix) and output.endswith(suffix, len(prefix)):
        return len(prefix), len(output) - len(suffix)
    return None, None


def _spans_after_rewrite(
    render: Render, turns: Sequence[Turn], first_index: int, output: str, start: int
) -> list[TurnSpan]:
    """Recompute spans against the final output. Each runs from the end of the previous text to the end of its own."""
    spans = []
    for index in range(first_index, len(turns)):
        text_start, text_end = _find_text_span(render, turns, index, output)
        found = text_start is not None and text_start >= start
        spans.append(
            TurnSpan(start, text_end, text_start, text_end)
            if found
            else TurnSpan(start, start, None, None)
        )
        start = spans[-1].end
    return [*spans[:-1], spans[-1]._replace(end=len(output))]


def render_with_spans(
    render: Render, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, list[TurnSpan], int | None]:
    """Render ``turns`` after the preceding ``context`` turns.

    Return the added text, the turns' spans within it, and the index of the first turn that rewrote history, if any.
    """
    all_turns, spans, rewritten_at = [*context, *turns], [], None
    context_output = output = render(context) if context else ""
    for index in range(len(context), len(all_turns)):
        previous = output
        output = render(all_turns[: index + 1])
        if not output.startswith(previous):
            rewritten_at = index - len(context)
            output = render(all_turns)
            break
        spans.append(
            TurnSpan(
                len(previous),
                len(output),
                *_find_text_span(render, all_turns[: index + 1], index, output),
            )
        )
    prefix_len = _common_prefix_length(context_output, output)
    if rewritten_at is not None:
        spans = _spans_after_rewrite(
            render, all_turns, len(context), output, prefix_len
        )
    shifted = [
        TurnSpan(*(None if offset is None else offset - prefix_len for offset in span))
        for span in spans
    ]
    return output[prefix_len:], shifted, rewritten_at


def can_render_in_parts(render: Render, turns: Sequence[Turn]) -> bool:
    """Return whether each turn renders the same given only the previous turn as given the full history.

    Return False if the template rejects such a pair, for example because it requires a user turn first.
    """
    try:
        deltas = [
            render(pair).removeprefix(render(pair[:1]))
            for pair in map(list, pairwise(turns))
        ]
        return "".join([render(turns[:1]), *deltas]) == render(turns)
    except Exception:
        return False


def _get_boundary_turns(turns: DataFrame) -> DataFrame:
    """Return two copies of the last turn of each part that is followed by another part.

    Their ``position`` sorts one copy before the next part and the other after its own part.
    """
    next_part = lead("part").over(Window.partitionBy("conv_id").orderBy("part"))
    parts = (
        turns.select("conv_id", "part").distinct().withColumn("following", next_part)
    )
    non_final_parts = stage(
        parts.dropna(subset="following").toDF(
            "of_conversation", "of_part", "following"
        ),
        "parts",
    )
    same_part = col("conv_id").eqNullSafe(col("of_conversation")) & (
        col("part") == col("of_part")
    )
    by_part = turns.join(non_final_parts, same_part).groupBy(
        "conv_id", "part", "following"
    )
    last_turns = by_part.agg(F.max(struct("turn", "role", "text")).alias("last"))
    copies = stack(lit(2), "following", lit(_BEFORE), "part", lit(_AFTER)).alias(
        "part", "position"
    )
    return last_turns.select("conv_id", "last.*", copies)


def _pieces(
    rows: Iterator[dict], size: int
) -> Iterator[tuple[list[dict], list[dict], bool]]:
    """Split one part's rows into pieces, yielding the preceding turn (if any), the piece, and whether more follow."""
    context, piece = [], []
    for row in rows:
        if row["position"] == _BEFORE:
            context = [row]
        elif row["position"] == _AFTER:
            yield context, piece, True
            return
        elif row["cut"] and len(piece) == size:
            yield context, piece, True
            context, piece = piece[-1:], [row]
        else:
            piece.append(row)
    yield context, piece, False


def _iter_partition_pieces(
    rows: Iterator[dict], size: int
) -> Iterator[tuple[tuple, list[dict], list[dict], bool]]:
    """Apply ``_pieces`` to every part in a partition, keying each result by conversation, part and piece index."""
    for (conv_id, part), part_rows in groupby(
        rows, lambda row: (row["conv_id"], row["part"])
    ):
        for index, piece in enumerate(_pieces(part_rows, size)):
            yield (conv_id, part, index), *piece


def _assign_parts(
    turns: DataFrame, ids_to_split: DataFrame | None, part_turns: int
) -> DataFrame:
    """Assign each turn a ``part`` and add the boundary rows.

    Only the conversations in ``ids_to_split`` are split and flagged as ``cut``.
    """
    turns = turns.withColumn("position", lit(_WITHIN))
    if ids_to_split is None:
        return turns.withColumns({"cut": lit(False), "part": lit(0).cast("long")})
    split_flags = ids_to_split.select(
        col("conv_id").alias("chosen"), lit(True).alias("cut")
    )
    is_split = col("cut").isNotNull()
    part = greatest(when(is_split, floor(col("turn") / part_turns)), lit(0))
    flagged = turns.join(
        split_flags, col("conv_id").eqNullSafe(col("chosen")), "left"
    ).drop("chosen")
    flagged = flagged.withColumns({"cut": is_split, "part": part})
    return flagged.unionByName(
        _get_boundary_turns(flagged.filter("cut")).withColumn("cut", lit(True))
    )


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    sort_cols = "conv_id", "part", "position", "turn", "role", "text"
    return df.repartition("conv_id", "part").sortWithinPartitions(*sort_cols)


def format_conversations(
    conversations: DataFrame,
    render: Render = INSTRUCTION.render,
    escape: Callable[[str], str] = INSTRUCTION.escape,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = PART_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations into rows of ``conv_id``, ``part``, ``piece``, ``text``, ``rewritten_at`` and ``turns``.

    Each turn has its ``role``, its span, the span of its escaped text, and whether that text counts towards the
    ``loss``. Spans are code point offsets into the row's ``text``. ``rewritten_at`` is null, or the index within the
    row of the first turn that changed earlier output; in that case the spans refer to the final text.

    A conversation of up to ``part_turns`` rows produces one row, flagged ``whole``. A longer one is split by turn
    number into parts that are rendered by separate tasks, and an oversized part is split further into pieces. Each
    gets the previous turn as context, and concatenating their texts by part and piece gives the full text. This is
    validated first with ``can_render_in_parts``, on a synthetic conversation and on every piece. If the template
    rewrites history or needs more context, the conversation is not split and one task renders it regardless of length.

    Rows are sorted by turn, role and text, nulls first. A null role or text is treated as empty, duplicate rows are
    separate turns, and rows with a null id form one conversation. Other columns are ignored, and empty input produces
    no rows.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    turns = conversations.select(
        column(id_col).alias("conv_id"),
        column(turn_col).alias("turn"),
        coalesce(make_valid_utf8(column(role_col)), lit("")).alias("role"),
        coalesce(make_valid_utf8(column(text_col)), lit("")).alias("text"),
    )

    def escape_turns(rows: list[dict]) -> list[Turn]:
        return [Turn(escape(row["role"]), escape(row["text"])) for row in rows]

    def validate_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, *_), context, piece, _ in _iter_partition_pieces(
            rows, part_turns
        ):
            yield {
                "conv_id": conv_id,
                "sound": can_render_in_parts(render, escape_turns(context + piece)),
            }

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for piece_key, context, piece, has_more in _iter_partition_pieces(
            rows, part_turns
        ):
            text, spans, rewritten_at = render_with_spans(
                render, escape_turns(piece), escape_turns(context)
            )
            turn_structs = [
                (
                    row["role"],
                    *span,
                    row["role"] in loss_roles and span.text_start is not None,
                )
                for row, span in zip(piece, spans)
            ]
            yield dict(
                zip(
                    schema.names,
                    (
                        *piece_key,
                        not (context or has_more),
                        text,
                        rewritten_at,
                        turn_structs,
                    ),
                )
            )

    def find_splittable_ids() -> DataFrame | None:
        if not can_render_in_parts(render, _PROBE_TURNS):
            return None
        long_convs = stage(
            turns.groupBy("conv_id").count().filter(col("count") > part_turns),
            "long-conversations",
        )
        if long_convs.isEmpty():
            return None
        split_turns = _repartition_and_sort(
            _assign_parts(turns, long_convs, part_turns).filter("cut")
        )
        checks = map_rows(
            split_turns,
            validate_parts,
            StructType([turns.schema["conv_id"]]).add("sound", "boolean"),
        )
        return stage(
            checks.groupBy("conv_id")
            .agg(every("sound").alias("sound"))
            .filter("sound"),
            "cut-conversations",
        )

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_PART_SCHEMA)])
    return map_rows(
        _repartition_and_sort(_assign_parts(turns, find_splittable_ids(), part_turns)),
        render_parts,
        schema,
    )
