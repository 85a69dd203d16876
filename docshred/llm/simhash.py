"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and meet-in-the-middle Hamming ball hashing."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from docshred.llm.hamming_balls import BITS, CELL_ROWS, find_hamming_edges
from docshred.llm.rows import (
    make_bytes_udf,
    column,
    document_key,
    deduplicate_by_key,
    unused_column_name,
)
from docshred.llm.text import split_into_blocks
from docshred.operators.components import connected_components
from docshred.operators.relate import lookup_join
from docshred.workspace import stage

SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace, and
    only A-Z are lowercased. Repeated shingles count once per occurrence. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for block in split_into_blocks(text):
        words += block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not num_shingles:
        return fingerprint(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = CELL_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the minimum id in its group) and
    ``is_first``, which is true for one document per group. Texts are read once and never shuffled. Equal fingerprints
    share one graph node, so a large group of duplicates costs no more than the same number of distinct documents.

    Null, empty and blank texts have fingerprint 0 and form one group. Duplicate input rows give duplicate output rows.
    Rows with the same id but different text are separate documents. A null id represents a group only if the group has
    no other id. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash = make_bytes_udf(partial(fingerprint, shingle_words=shingle_words), "long")
    fingerprints = docs.select(
        document_key(id_col, text_col).alias("key"),
        simhash(column(text_col)).alias("fingerprint"),
    )
    fingerprints = stage(fingerprints, "simhash")
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance, cell_rows), "a", "b"
    )
    grouped = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    grouped = grouped.withColumn("leader", coalesce("leader", "fingerprint"))
    canonical_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    return lookup_join(
        grouped, grouped.groupBy("leader").agg(canonical_key.alias("first")), "leader"
    ).select(
        "key",
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the minimum id, with all its columns."""
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    key_col = unused_column_name(docs, "key")
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_col, document_key(id_col, text_col)), key_col, [text_col]
    )
    canonical_keys = (
        groups.filter("is_first").select(col("key").alias(key_col)).distinct()
    )
    return unique_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)
