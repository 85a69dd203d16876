"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

See Gan et al., "Locality-Sensitive Hashing Scheme Based on Dynamic Collision Counting" (SIGMOD 2012), and Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (VLDB 2015).

Each hash function is a single random projection, stored as a sorted array. A vector *collides* with a query in an array
if it lies in a window centred on the query. Widening the windows replaces rehashing at a larger radius (virtual
rehashing), and only newly covered entries are counted. Exact cosine similarity is computed for the vectors that reach
the collision threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from docshred.llm.rows import column

_MAX_UNIT_DISTANCE = 2.0
_CALIBRATION_POINTS = 4096
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class LshConfig:
    """LSH index parameters. Radii are Euclidean distances between unit vectors."""

    projections: int = 128
    window: float = 1.2
    """Half-width of the collision window around the query, as a multiple of the radius."""
    first_radius: float = 0.25
    growth: float = sqrt(2)
    miss_rate: float = 0.02
    """Probability that a vector exactly one radius from the query stays below the collision threshold."""
    seed: int = 0

    def __post_init__(self):
        if (
            self.projections < 1
            or min(self.window, self.first_radius) <= 0
            or self.growth <= 1
        ):
            raise ValueError(
                "projections, window and first_radius must be positive, and growth above 1"
            )

    def draw(self, dimensions: int) -> tuple[np.ndarray, int]:
        """Generate the random projections and a collision threshold calibrated on random offsets of one radius.

        Projections are drawn in orthogonal sets, which lowers the variance of collision counts over independent draws.
        """
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        bases = [
            np.linalg.qr(rng.normal(size=shape)).Q.T
            for _ in range(ceil(self.projections / dimensions))
        ]
        projections = np.vstack(bases)[: self.projections] * sqrt(dimensions)
        offsets = rng.normal(size=(_CALIBRATION_POINTS, dimensions))
        collisions = (
            np.abs(offsets @ projections.T) <= self.window * _lengths(offsets)[:, None]
        ).sum(axis=1)
        return projections, int(np.quantile(collisions, self.miss_rate))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


class CollisionIndex:
    """LSH index for one shard.

    The sorted arrays are offset into disjoint value ranges and concatenated, so one binary search covers them all.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._lengths = _lengths(vectors)
        self._hashing = config
        self._projections, self._threshold = config.draw(vectors.shape[1])
        self._origins = (
            np.arange(config.projections) * 4 * (sqrt(vectors.shape[1]) + config.window)
        )
        positions = (
            self._projections @ vectors.T / self._lengths + self._origins[:, None]
        )
        order = positions.argsort(axis=1)
        self._positions = np.take_along_axis(positions, order, axis=1).ravel()
        self._rows = order.astype(np.min_scalar_type(len(ids))).ravel()

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each row in the given slices of the sorted arrays."""
        slices = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))

    def verified(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of all vectors that reach the collision threshold, best first.

        The search radius grows until ``k`` of them lie within it.
        """
        query_norm = _lengths(query)
        centres = self._projections @ query / query_norm + self._origins
        low = high = self._positions.searchsorted(centres)
        collisions = np.zeros(len(self._ids), np.intp)
        unscored = self._ids != exclude_id
        ids, scores = self._ids[:0], np.empty(0)
        radius = min(self._hashing.first_radius, _MAX_UNIT_DISTANCE)
        while True:
            half_width = self._hashing.window * radius
            new_low = self._positions.searchsorted(centres - half_width)
            new_high = self._positions.searchsorted(centres + half_width)
            collisions += self._count(new_low, low) + self._count(high, new_high)
            low, high = new_low, new_high
            rows = np.flatnonzero(
                unscored
                & ((collisions >= self._threshold) | (radius == _MAX_UNIT_DISTANCE))
            )
            unscored[rows] = False
            # Sum row by row: a matrix product may round identical vectors differently, so they would no longer tie.
            cosines = (self._vectors[rows] * query).sum(axis=1) / (
                self._lengths[rows] * query_norm
            )
            ids = np.append(ids, self._ids[rows])
            scores = np.append(scores, cosines)
            kth_cosine = (
                np.partition(scores, -k)[-k].clip(-1, 1) if len(scores) >= k else -1
            )
            kth_distance = sqrt(2 - 2 * kth_cosine)
            if kth_distance <= radius:
                order = np.lexsort((ids, -scores))
                return ids[order], scores[order]
            radius = min(radius * self._hashing.growth, kth_distance)


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors as NumPy arrays.

    Each vector is scaled by a power of two, which preserves cosines and avoids overflow or underflow when squaring.
    """
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["id"].to_numpy(), np.ldexp(vectors, -exponents)


def _valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select the rows with a non-null id and a finite, non-zero vector, deduplicated by id."""
    vectors = df.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    # Spark sorts NaN above infinity, so one check on the maximum magnitude catches both.
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    has_no_nulls = ~exists("vector", lambda component: component.isNull())
    valid = vectors.filter(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    )
    return (
        valid.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimensions", size("vector"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 16384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate top ``k`` neighbours per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. Each true neighbour is
    found with probability at least ``1 - config.miss_rate``. If there are at most ``k`` candidates, all are returned.

    Every vector is indexed, in shards of about ``shard_rows``, and a task searches one shard for one block of about
    ``block_rows`` queries. Both sides are hash-partitioned by id, so duplicate vectors do not cause skew.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the minimum vector.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(shard) and len(query_block)):
            return _MATCH_SCHEMA.empty_table()
        index = CollisionIndex(*_as_matrix(shard), config)
        results = []
        for query_id, query in zip(*_as_matrix(query_block)):
            ids, scores = index.verified(query, k, query_id if exclude_self else None)
            results.append(
                (np.full(len(ids[:k]), query_id), ids[:k].copy(), scores[:k].copy())
            )
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=_MATCH_SCHEMA
        )

    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    index_side = _valid_vectors(vectors, id_col, vector_col).withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_side = _valid_vectors(queries, id_col, vector_col).withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    # The search is CPU-heavy on little data, so set the partition count explicitly to stop AQE coalescing by size.
    group_cols = ("dimensions", "shard", "block")
    num_partitions = min(2 * num_shards * num_blocks, 1 << 17)
    index_side, query_side = (
        side.repartition(num_partitions, *group_cols).groupBy(*group_cols)
        for side in (index_side, query_side)
    )
    matches = index_side.cogroup(query_side).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
