"""Round-trip formatted conversations to verify that neither the template nor the loss mask dropped or added content."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docshred.llm.chat_templates import INSTRUCTION, MarkerTemplate
from docshred.llm.rows import map_rows

_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean"""


def _compute_digests(parts: Iterable[dict], template: MarkerTemplate) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        turns = template.parse(part["text"])
        loss_segments = (
            part["text"][turn["text_start"] : turn["text_end"]]
            for turn in part["turns"]
            if turn["loss"]
        )
        loss_text = "".join(map(template.unescape, loss_segments))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewritten_at"] is not None
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_conversations(
    formatted: DataFrame, template: MarkerTemplate = INSTRUCTION
) -> DataFrame:
    """Return one row of counts and digests per conversation in the output of ``format_conversations``.

    Turns are parsed from the formatted text alone and hashed as role, LF, text, LF. The loss text is the unescaped text
    selected by the loss mask. Single-row conversations are hashed before the shuffle. SHA-256 is sequential, so the
    parts of a longer conversation are shuffled to a single task and streamed through it in order.
    """

    def hash_single_part(parts: Iterator[dict]) -> Iterator[dict]:
        for part in parts:
            yield (
                {
                    "conv_id": part["conv_id"],
                    "digests": _compute_digests([part], template),
                }
                if part["whole"]
                else part
            )

    def hash_multi_part(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, digests), parts in groupby(
            rows, lambda row: (row["conv_id"], row["digests"])
        ):
            yield {"conv_id": conv_id, **(digests or _compute_digests(parts, template))}

    digest_type = StructType.fromDDL(_DIGEST_SCHEMA)
    prehashed = map_rows(
        formatted,
        hash_single_part,
        StructType(list(formatted.schema)).add("digests", digest_type),
    )
    sorted_df = prehashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_rows(
        sorted_df,
        hash_multi_part,
        StructType([formatted.schema["conv_id"], *digest_type]),
    )
