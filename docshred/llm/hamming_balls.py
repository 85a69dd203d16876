"""Link 64-bit fingerprints within a small Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within distance ``d`` if and only if some *variant* is within ``ceil(d / 2)`` of one and
``floor(d / 2)`` of the other. Each fingerprint therefore emits all variants within half the radius, the variants are
shuffled, and fingerprint pairs that collide on a variant are deduplicated, verified and linked.

A Hamming ball of radius two has 2,081 variants, so one row per variant would take more space than the document itself.
Variants are instead shuffled in packed form. The shuffle key is a variant's low bits, called its *cell*, and one row
represents all of a fingerprint's variants in that cell. The receiving task unpacks them. A skewed cell is re-keyed on
more bits, up to the full variant, which only fingerprints within one ball can share. Group size is thus bounded
regardless of corpus size or the number of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, expr, lit

from docshred.operators.relate import flag_members, union_all
from docshred.workspace import stage

BITS = 64
CELL_ROWS = 50_000
MAX_DISTANCE = 6
_LEAST_CELL_BITS = 10
_SPLIT_BITS = 9
_VARIANT_BATCH_SIZE = 1 << 17
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _to_signed(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)


def _low_bits_mask(num_bits: int) -> int:
    return _to_signed((1 << num_bits) - 1)


def _ball_size(num_bits: int, radius: int) -> int:
    return sum(comb(num_bits, num_flips) for num_flips in range(radius + 1))


def _flip_masks(start_bit: int, end_bit: int, radius: int) -> list[int]:
    """Return all masks that flip at most ``radius`` bits in ``[start_bit, end_bit)``, fewest flips first."""
    bits = [1 << bit for bit in range(start_bit, end_bit)]
    return [
        _to_signed(sum(subset))
        for num_flips in range(radius + 1)
        for subset in combinations(bits, num_flips)
    ]


def _expand_variants(
    packed: DataFrame, bits: int, new_bits: int, radius: int
) -> DataFrame:
    """Expand the variants up to bit ``new_bits``, using the flips not already used in the low ``bits`` bits."""
    masks = expr(
        f"array({', '.join(f'{mask}L' for mask in _flip_masks(bits, new_bits, radius))})"
    )
    mask_counts = array(
        *(lit(_ball_size(new_bits - bits, radius - used)) for used in range(radius + 1))
    )
    fingerprint = col("fingerprint")
    flipped = fingerprint.bitwiseAND(_low_bits_mask(bits)).bitwiseXOR(col("cell"))
    exploded = packed.withColumn(
        "mask", explode(F.slice(masks, 1, mask_counts[bit_count(flipped)]))
    )
    cell = (
        fingerprint.bitwiseAND(_low_bits_mask(new_bits))
        .bitwiseXOR(flipped)
        .bitwiseXOR(col("mask"))
    )
    return exploded.select("fingerprint", cell.alias("cell"))


def _iter_variant_batches(
    centres: np.ndarray, remaining_flips: np.ndarray, masks: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices with a matrix of their variants, flipping up to ``remaining_flips`` bits per row."""
    for radius, ball in enumerate(masks):
        rows = np.flatnonzero(remaining_flips == radius)
        step = max(1, _VARIANT_BATCH_SIZE // len(ball))
        for start in range(0, len(rows), step):
            yield rows[start : start + step], centres[
                rows[start : start + step], None
            ] ^ ball


class _VariantIndex:
    """Maps each variant in a cell's inner balls to one row that emitted it.

    One row per variant is enough: it is within the maximum distance of every other row that emits the variant, so a
    star graph centred on it gives the same connected components as linking all pairs.
    """

    def __init__(self, batches: list[tuple[np.ndarray, np.ndarray]]):
        self._variants, first = np.unique(
            np.concatenate([batch.ravel() for _, batch in batches]), return_index=True
        )
        self._rows = np.concatenate(
            [rows.repeat(batch.shape[1]) for rows, batch in batches]
        )[first]
        self._slot_bits = len(self._variants).bit_length() + 4
        self._occupied = np.zeros(1 << self._slot_bits, bool)
        self._occupied[self._slots(self._variants)] = True

    def _slots(self, variants: np.ndarray) -> np.ndarray:
        return (
            variants.view(np.uint64) * _GOLDEN_RATIO
            >> np.uint64(BITS - self._slot_bits)
        ).view(np.int64)

    def collisions(
        self, rows: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that share a variant. A hash prefilter skips the binary search for most variants."""
        variants = batch.ravel()
        candidates = np.flatnonzero(self._occupied.take(self._slots(variants)))
        indices = np.searchsorted(self._variants, variants[candidates]).clip(
            max=len(self._variants) - 1
        )
        is_match = self._variants[indices] == variants[candidates]
        return (
            rows[candidates[is_match] // batch.shape[1]],
            self._rows[indices[is_match]],
        )


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each row pair in place, so ``parent`` maps every row to its set's lowest index."""
    while (disjoint := parent[left] != parent[right]).any():
        left = parent[left[disjoint]]
        right = parent[right[disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def _find_edges_within_cells(
    packed: DataFrame, bits: int, max_distance: int
) -> DataFrame:
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        np.array(_flip_masks(bits, BITS, radius), np.int64)
        for radius in range(outer_radius + 1)
    ]
    high_bits_mask = ~_low_bits_mask(bits)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        hashes = np.sort(cell["fingerprint"].to_numpy())
        centres = hashes & high_bits_mask | cell["cell"][0].as_py()
        used_flips = np.bitwise_count((hashes ^ centres).view(np.uint64)).astype(int)
        parent = np.arange(len(hashes))
        if inner_balls := list(
            _iter_variant_batches(centres, inner_radius - used_flips, masks)
        ):
            variant_index = _VariantIndex(inner_balls)
            for rows, variants in _iter_variant_batches(
                centres, outer_radius - used_flips, masks
            ):
                left, right = variant_index.collisions(rows, variants)
                left, right = np.divmod(
                    np.unique((left * len(hashes) + right)[left != right]), len(hashes)
                )
                verified = (
                    np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
                    <= max_distance
                )
                _union_sets(parent, left[verified], right[verified])
        non_roots = np.flatnonzero(parent != np.arange(len(hashes)))
        return pa.table({"a": hashes[non_roots], "b": hashes[parent[non_roots]]})

    return packed.groupBy("cell").applyInArrow(find_cell_edges, "a long, b long")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` that span exactly the connected components of near-duplicate ``fingerprint`` values.

    Near-duplicates differ in at most ``max_distance`` bits. Each cell returns a spanning forest of its verified pairs,
    so a dense cluster's edge count is linear in its size. ``cell_rows`` bounds task memory without affecting results.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}, as the balls grow steeply"
        )
    distinct_df = stage(
        fingerprints.select("fingerprint").dropna().distinct(), "fingerprints"
    )
    radius = (max_distance + 1) // 2
    count = distinct_df.count()
    valid_widths = (
        bits
        for bits in range(_LEAST_CELL_BITS, BITS)
        if count * _ball_size(bits, radius) < cell_rows << bits - 1
    )
    bits = next(valid_widths, BITS)
    packed = _expand_variants(
        distinct_df.withColumn("cell", lit(0).cast("long")), 0, bits, radius
    )
    edge_dfs = []
    while bits < BITS:
        skewed_cells = stage(
            packed.groupBy("cell").count().filter(col("count") > cell_rows),
            "crowded-cells",
        )
        if skewed_cells.isEmpty():
            break
        flagged = flag_members(packed, skewed_cells, "cell", "crowded")
        new_bits = min(BITS, bits + _SPLIT_BITS)
        edge_dfs.append(
            _find_edges_within_cells(
                flagged.filter("not crowded").drop("crowded"), bits, max_distance
            )
        )
        packed = _expand_variants(
            stage(flagged.filter("crowded"), "crowded-variants"), bits, new_bits, radius
        )
        bits = new_bits
    return union_all([*edge_dfs, _find_edges_within_cells(packed, bits, max_distance)])
