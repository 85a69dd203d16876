"""Mix sources to target weights by balanced sampling with the cube method.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (Biometrika 2004), and Chauvet, "Stratified
balanced sampling" (Survey Methodology 2009) for running it in blocks.

With a sampling rate of 1.4, each document of a source gets one copy and an inclusion probability of 0.4 for another.
The *flight phase* moves these probabilities to 0 or 1 by a random walk in the null space of two balancing constraints,
which preserves the source's expected word and document counts. It runs on small blocks of a source, each of which
leaves at most two units undecided. These are merged into new blocks until at most two remain for the *landing phase*.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from docshred.llm.rows import (
    column,
    document_key,
    deduplicate_by_key,
    unused_column_name,
)
from docshred.operators.relate import union_all
from docshred.workspace import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 256
_PROBABILITY_EPSILON = 1e-9
_BALANCE_TOLERANCE = 0.005
_MAX_FLIGHTS = 16


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _null_direction(balance_matrix: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return a direction that preserves all totals, by projecting the first movable unit's axis onto the null space."""
    scale = np.sqrt(probs * (1 - probs))
    basis = np.linalg.qr(balance_matrix * scale[:, None]).Q
    pivot = np.argmax((basis * basis).sum(axis=1) < 1 - 1e-6)
    direction = -(basis @ basis[pivot])
    direction[pivot] += 1
    return direction * scale


def run_flight_phase(
    probs: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most one per column of ``balance_matrix`` is undecided.

    Preserves ``probs @ balance_matrix`` and the expected value of each probability. Earlier units are decided first
    where possible, so put the largest units first.
    """
    probs = probs.copy()
    while (
        len(undecided := np.flatnonzero((probs > 0) & (probs < 1)))
        > balance_matrix.shape[1]
    ):
        current = probs[undecided]
        direction = _null_direction(balance_matrix[undecided], current)
        forward = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        backward = 1 / np.maximum(-direction / (1 - current), direction / current).max()
        current += direction * (
            forward if rng.random() * (forward + backward) < backward else -backward
        )
        probs[undecided] = np.where(
            np.minimum(current, 1 - current) < _PROBABILITY_EPSILON,
            current > 0.5,
            current,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining undecided probabilities to minimise the balancing error, prioritising earlier columns."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def rounding_error(rounding: tuple[float, ...]) -> tuple[float, ...]:
        return (
            *np.abs((rounding - probs[undecided]) @ balance_matrix[undecided]).round(6),
            rng.random(),
        )

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=rounding_error
    )
    return rounded


def _sample_final_block(
    probs: np.ndarray,
    balance_matrix: np.ndarray,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run both phases on a source's final block and return the attempt with the smallest word count error.

    Retries while the error exceeds ``tolerance``, because a very small source may be left rounding a long document.
    """
    attempts = []
    for _ in range(_MAX_FLIGHTS):
        rounded = run_landing_phase(
            run_flight_phase(probs, balance_matrix, rng), balance_matrix, rng
        )
        attempts.append((abs((rounded - probs) @ balance_matrix[:, 0]), rounded))
        if attempts[-1][0] <= tolerance:
            break
    return min(attempts, key=lambda attempt: attempt[0])[1]


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the flight phase on a block, plus the landing phase on a source's final block. Independent of row order."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    rng = np.random.default_rng(block["draw"][0].as_py() % 2**64)
    probs = block["chance"].to_numpy()
    balance_matrix = np.column_stack([block["size"].to_numpy(), np.ones(len(block))])
    if block["blocks"][0].as_py() == 1:
        probs = _sample_final_block(
            probs, balance_matrix, _BALANCE_TOLERANCE * block["target"][0].as_py(), rng
        )
    else:
        probs = run_flight_phase(probs, balance_matrix, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(units: DataFrame, block_rows: int) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. Each pass reduces the undecided units by a factor of ``block_rows / 2``."""
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    fan_in = block_rows // 2
    next_blocks = {
        "block": floor(col("block") / fan_in),
        "blocks": ceil(col("blocks") / fan_in),
    }
    decided_parts = []
    while True:
        sampled = stage(
            units.groupBy("source", "block").applyInArrow(_sample_block, units.schema),
            "flight",
        )
        decided_parts.append(sampled.filter(~is_undecided))
        units = sampled.filter(is_undecided).withColumns(next_blocks)
        if units.isEmpty():
            return union_all(decided_parts)


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join on ``source`` with null-safe equality."""
    lookup = per_source.withColumnRenamed("source", "of_source")
    return df.join(lookup, col("source").eqNullSafe(col("of_source")), "left").drop(
        "of_source"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's ``source_size``, ``documents`` and ``target``.

    Uses water-filling: the words per unit of weight increase until uncapped sources absorb the excess of capped ones.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    # Decimal sums are order-independent, which keeps reruns deterministic.
    max_weights = weights.groupBy("source").agg(
        F.max(col("weight").try_cast("decimal(30, 12)")).alias("weight")
    )
    sources = stage(
        _join_on_source(totals, max_weights).withColumn(
            "weight", greatest("weight", lit(0))
        ),
        "sources",
    )
    size = col("source_size")
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        sums = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = sums.first()
        next_level = (
            (share * total_words - max_repeats * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_level <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_level


def build_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Build weights for ``plan_mix`` by cycling ``pattern`` over the sources in code point order, nulls last.

    Sources are numbered within range partitions, so only the per-partition counts are shuffled to a single task.
    """
    sources = (
        docs.select(column(source_col).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    indexed = sources.withColumns(
        {"range": spark_partition_id(), "row": monotonically_increasing_id()}
    )
    indexed = stage(indexed, "sorted-sources")
    partition_stats = indexed.groupBy("range").agg(
        count("*").alias("size"), F.min("row").alias("first_row")
    )
    offset = (
        F.sum("size").over(Window.orderBy("range")) - col("size") - col("first_row")
    )
    with_offsets = indexed.join(
        partition_stats.select("range", offset.alias("shift")), "range"
    )
    pattern_idx = ((col("row") + col("shift")) % len(pattern)).cast("int")
    return with_offsets.select(
        "source",
        get(lit([float(weight) for weight in pattern]), pattern_idx).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document the mix contains. No text is shuffled.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``share`` times the corpus's word count is split
    across sources by weight. Each target is capped at ``max_repeats`` times its source's word count, and the excess is
    redistributed. A source misses its target by at most half of one document, usually a short one. The result is
    deterministic for a given ``seed``.

    Returns one row per document with its ``key``, ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``copies`` and ``taken`` (the sampled word count).

    Null is treated as its own source, and null or empty text has size 0. Sources without a positive weight are not
    sampled; if a source has several weights, the largest is used. Rows are deduplicated on id, source and text, even
    when the id is null. Other columns are ignored, and empty input produces an empty plan.
    """
    if block_rows < 4 or share < 0 or max_repeats < 1:
        raise ValueError(
            "block_rows must be at least 4, share at least 0 and max_repeats at least 1"
        )
    key = document_key(id_col, source_col, text_col)
    size = word_count(column(text_col))
    doc_sizes = docs.select(
        key.alias("key"), column(source_col).alias("source"), size.alias("size")
    )
    doc_sizes = stage(doc_sizes.distinct(), "sizes")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    key_hash = xxhash64("key", lit(seed))
    num_blocks = ceil(col("documents") / block_rows)
    units = _join_on_source(
        doc_sizes, _compute_source_targets(doc_sizes, weights, share, max_repeats)
    ).withColumns(
        {
            "chance": rate - floor(rate),
            "draw": key_hash,
            "blocks": num_blocks,
            "block": pmod(key_hash, num_blocks),
        }
    )
    copies = floor(rate) + col("chance").cast("long")
    return _draw_balanced_sample(units, block_rows).select(
        "key",
        col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each document as many times as the plan from ``plan_mix`` specifies, keeping all its columns.

    Adds a ``copy`` column that numbers each document's copies from 1, replacing any existing column of that name.
    """
    key_col = unused_column_name(docs, "key")
    copies_col = unused_column_name(docs, "copies")
    keyed_docs = docs.withColumn(key_col, document_key(id_col, source_col, text_col))
    copy_counts = plan.filter(col("copies") > 0).select(
        col("key").alias(key_col), col("copies").alias(copies_col)
    )
    sampled = deduplicate_by_key(keyed_docs, key_col, [text_col]).join(
        copy_counts, key_col
    )
    return sampled.withColumn(
        "copy", explode(sequence(lit(1), col(copies_col).cast("int")))
    ).drop(key_col, copies_col)
