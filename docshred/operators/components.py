"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration roughly halves
the length of every path and never increases the edge count. Both steps are a min aggregation and a join, so
the neighbors of a high-degree node are never collected into a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from docshred.operators.relate import lookup_join
from docshred.workspace import stage

log = logging.getLogger(__name__)

MAX_NODES_IN_MEMORY = 200_000


def _contract_local_edges(edges: DataFrame, max_nodes_in_memory: int) -> DataFrame:
    """Contract each partition's edges into stars using union-find. This preserves connectivity and saves iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            star_edges = pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )
            parents.clear()
            return star_edges

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["leader"].to_pylist()):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
                if len(parents) == max_nodes_in_memory:
                    yield flush(batch.schema)
        if parents:
            yield flush(batch.schema)

    return edges.mapInArrow(contract_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum neighbor of its parent."""
    min_neighbors = edges.groupBy(col("node").alias("via")).agg(
        F.min("leader").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("leader", "via"), min_neighbors, "via", "left"
    )
    return joined.select("node", coalesce("least", "via").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its parents to the minimum of those parents."""
    min_neighbors = edges.groupBy("node").agg(F.min("leader").alias("least"))
    node = when(col("leader") == col("least"), col("node")).otherwise(col("leader"))
    return lookup_join(edges, min_neighbors, "node").select(
        node.alias("node"), col("least").alias("leader")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "leader")).alias("side", "end"))
    node_status = endpoints.groupBy("end").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("busy")
    )
    return node_status.filter("busy").isEmpty()


def connected_components(
    edges: DataFrame, src: str, dst: str, max_nodes_in_memory: int = MAX_NODES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` to its ``leader``, the minimum node of its component. Leaders get no row of their own."""
    edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("leader")
    )
    for iteration in count(1):
        edges = stage(
            _contract_local_edges(edges.distinct(), max_nodes_in_memory), "edges"
        )
        if _has_converged(edges):
            log.info("found the connected components in %d passes", iteration)
            return edges
        edges = _small_star(_large_star(edges))
