"""Find all pairs of strings within edit distance two, using signature blocking to avoid an all-pairs comparison.

Two such strings have the form ``P x M y S`` and ``P x' M y' S``, where each of x, x', y and y' is at most one
character, and P and S are their longest common prefix and suffix. They therefore share the signature ``(P, M, S)``,
and all strings that share a signature are within two edits of each other, so a bucket contains only true matches.

P can end only at a branch point, where another string with the same prefix continues differently, and the same
holds for S. A string has few branch points regardless of its length, which keeps its signature count small. Few
of those can precede a long M, because the other string must also match after the edit. Only these split points
are combined from both ends, which avoids the cross product of all branch points.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from docshred.functions.arrays import bind, evaluate_once
from docshred.operators.relate import lookup_join
from docshred.session import small_tasks
from docshred.workspace import stage

MAX_EDITS = 2

_HASH_BLOCK_LENGTH = 512
_LONG_MIDDLE = 4
_CHARACTERS_PER_TASK = 500_000
# Number of characters one edit consumes from each string: substitution, deletion, insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))


def _next_code_point(text: Column, prefix_length: Column) -> Column:
    """Return the code point after ``prefix_length`` characters as ``next``, or -1 at the end of the string."""
    character = substr(text, prefix_length + 1, lit(1))
    return when(character == "", -1).otherwise(F.ascii(character)).alias("next")


def _filter_branching_prefixes(steps: DataFrame) -> DataFrame:
    """Keep the rows whose prefix hash (``stem``) has more than one distinct ``next`` value."""
    branching_df = (
        steps.groupBy("stem")
        .agg((F.min("next") != F.max("next")).alias("forks"))
        .filter("forks")
        .select("stem")
    )
    return lookup_join(
        steps.drop("next"), stage(branching_df, "stems"), "stem", "left_semi"
    )


def _prefix_hashes(texts_df: DataFrame) -> DataFrame:
    """Return the hash (``stem``), length (``kept``) and ``next`` code point of every prefix, in both directions.

    A prefix is hashed as its full blocks plus the remainder, so a very long string is not rescanned per character.
    """
    directed_text, offset, block, block_pos = map(
        col, ("reading", "offset", "block", "step")
    )

    def build_block(start: Column) -> Column:
        prefix_hash = xxhash64("backwards", left(directed_text, start))
        chunk = substr(directed_text, start + 1, lit(_HASH_BLOCK_LENGTH))
        return struct(
            start.alias("offset"), prefix_hash.alias("head"), chunk.alias("block")
        )

    blocks = transform(
        sequence(lit(0), length(directed_text), lit(_HASH_BLOCK_LENGTH)), build_block
    )
    return (
        texts_df.select(
            "id",
            posexplode(array("text", reverse("text"))).alias("backwards", "reading"),
        )
        .select("id", "backwards", inline(blocks))
        .withColumn(
            "step",
            explode(
                sequence(lit(0), least(length(block), lit(_HASH_BLOCK_LENGTH - 1)))
            ),
        )
        .select(
            "id",
            "backwards",
            (offset + block_pos).alias("kept"),
            xxhash64("head", left(block, block_pos)).alias("stem"),
            _next_code_point(block, block_pos),
        )
    )


def _branch_points(texts_df: DataFrame) -> DataFrame:
    """Return per ``id`` the prefix (``starts``) and suffix (``ends``) lengths at which it diverges from another string."""
    prefix_length = col("kept")
    return (
        _filter_branching_prefixes(_prefix_hashes(texts_df))
        .groupBy("id")
        .agg(
            collect_list(when(col("backwards") == 0, prefix_length)).alias("starts"),
            collect_list(when(col("backwards") == 1, prefix_length)).alias("ends"),
        )
    )


def _candidate_split_points(branches_df: DataFrame) -> DataFrame:
    """Return per ``id`` the split points from the start (``heads``) and end (``tails``) that a long M can follow.

    A split point consists of ``kept`` characters up to a branch point, then zero or one ``skipped`` characters.
    It qualifies if a string that diverges there has a split point followed by the same ``_LONG_MIDDLE`` characters.
    """
    directed_text = col("reading")
    prefix_length = col("kept")
    is_reversed = col("backwards") == 1
    lookahead = substr(
        directed_text, prefix_length + col("skipped") + 1, lit(_LONG_MIDDLE)
    )
    splits_df = (
        branches_df.select(
            "*",
            posexplode(array("text", reverse("text"))).alias("backwards", "reading"),
        )
        .withColumn(
            "kept", explode(when(is_reversed, col("ends")).otherwise(col("starts")))
        )
        .withColumn("skipped", explode(lit([0, 1])))
        .filter(length(lookahead) == _LONG_MIDDLE)
        .withColumn(
            "stem", xxhash64("backwards", left(directed_text, prefix_length), lookahead)
        )
        .select(
            "id",
            "backwards",
            "kept",
            "skipped",
            "stem",
            _next_code_point(directed_text, prefix_length),
        )
    )
    split_point = struct("kept", "skipped")
    return (
        _filter_branching_prefixes(splits_df)
        .groupBy("id")
        .agg(
            collect_list(when(~is_reversed, split_point)).alias("heads"),
            collect_list(when(is_reversed, split_point)).alias("tails"),
        )
    )


def _signatures(branches_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``signature`` for each split at a string's branch points that another string may share."""
    text, size, prefix_length, suffix_length, head_skip, tail_skip = map(
        col, ("text", "size", "start", "end", "first", "last")
    )

    def build_skips(head_skip: int, tail_skip: int) -> Column:
        return struct(lit(head_skip).alias("first"), lit(tail_skip).alias("last"))

    sized_df = branches_df.withColumn("size", length(text))
    prefixes_df = sized_df.select(
        "id", "text", "ends", "size", explode("starts").alias("start")
    )
    # Adjacent edits leave M empty, in which case S need not begin at a branch point.
    one_gap_signature = xxhash64(
        left(text, prefix_length), substr(text, prefix_length + col("edits") + 1)
    )
    one_gap_df = (
        prefixes_df.withColumn("edits", explode(lit(list(range(MAX_EDITS + 1)))))
        .filter(prefix_length + col("edits") <= size)
        .select("id", one_gap_signature.alias("signature"))
    )
    middle_size = size - prefix_length - suffix_length - head_skip - tail_skip
    middle = substr(text, prefix_length + head_skip + 1, middle_size)
    two_gap_signature = xxhash64(
        left(text, prefix_length), middle, right(text, suffix_length)
    ).alias("signature")
    short_middle_df = (
        prefixes_df.withColumn("end", explode("ends"))
        .select(
            "*",
            inline(
                array(
                    build_skips(0, 0),
                    build_skips(0, 1),
                    build_skips(1, 0),
                    build_skips(1, 1),
                )
            ),
        )
        .filter(middle_size.between(1, _LONG_MIDDLE - 1))
        .select("id", two_gap_signature)
    )
    long_middle_df = (
        sized_df.select("*", inline("heads").alias("start", "first"))
        .select("*", inline("tails").alias("end", "last"))
        .filter(middle_size >= _LONG_MIDDLE)
        .select("id", two_gap_signature)
    )
    return one_gap_df.unionByName(short_middle_df).unionByName(long_middle_df)


def _candidates(texts_df: DataFrame) -> DataFrame:
    """Return the candidate pairs of strings that share a signature, with ``id_1`` less than ``id_2``."""
    total_chars = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        total_chars // _CHARACTERS_PER_TASK,
    )
    branches_df = stage(
        texts_df.join(
            _branch_points(texts_df.repartition(num_partitions)).hint("merge"), "id"
        ),
        "forks",
    )
    branches_df = stage(
        branches_df.join(
            _candidate_split_points(branches_df.repartition(num_partitions)).hint(
                "merge"
            ),
            "id",
            "left",
        ),
        "cuts",
    )
    # Force a sort-merge join: Spark estimates the signatures to be as small as the input and might broadcast them.
    signatures_df = _signatures(branches_df.repartition(num_partitions)).hint("merge")
    matches_df = signatures_df.toDF("id_1", "signature").join(
        signatures_df.toDF("id_2", "signature"), "signature"
    )
    return stage(
        matches_df.filter(col("id_1") < col("id_2")).select("id_1", "id_2").distinct(),
        "pairs",
    )


def _strip_common_prefix(a: Column, b: Column) -> Column:
    """Strip the common prefix, found by binary search, and return both remainders reversed."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate_length = prefix_length + F.pow(lit(2), exponent).cast("int")
        return when(
            left(a, candidate_length) == left(b, candidate_length), candidate_length
        ).otherwise(prefix_length)

    exponents = sequence(log2(length(a) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(
        exponents,
        lit(0),
        extend_prefix,
        lambda n: array(*(reverse(substr(t, n + 1)) for t in (a, b))),
    )


def bounded_edit_distance(a: Column, b: Column) -> Column:
    """Return the edit distance if it is at most two, otherwise null. Avoids the quadratic cost of ``levenshtein``.

    With the common prefix and suffix stripped, the strings differ at both ends, so each end takes one edit
    and the middle must match.
    """

    def compute_distance(stripped: Column) -> Column:
        def extract_middle(
            side: int, first_edit: tuple[int, int], last_edit: tuple[int, int]
        ) -> Column:
            size = length(stripped[side]) - first_edit[side] - last_edit[side]
            return when(
                size >= 0, substr(stripped[side], lit(first_edit[side] + 1), size)
            )

        max_length = greatest(length(stripped[0]), length(stripped[1]))
        middle_matches = (
            extract_middle(0, first, last) == extract_middle(1, first, last)
            for first, last in product(_EDITS, repeat=2)
        )
        return when(max_length <= MAX_EDITS, max_length).when(
            greatest(*middle_matches), MAX_EDITS
        )

    return bind(
        _strip_common_prefix(a, b),
        lambda remainders: bind(
            _strip_common_prefix(remainders[0], remainders[1]), compute_distance
        ),
    )


def find_similar_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs of rows whose ``column`` values are one or two edits apart. The values must be distinct.

    Each input column appears twice, as ``<name>_a`` and ``<name>_b``, followed by ``distance``. Side ``a`` is
    the string that sorts first. Hashes only generate candidates; each pair is verified on the actual strings.
    """
    with small_tasks(df.sparkSession):
        indexed_df = stage(df.withColumn("id", monotonically_increasing_id()), "texts")
        pairs_df = _candidates(indexed_df.select("id", col(column).alias("text")))
    row_struct = struct(column, *(name for name in df.columns if name != column))
    for side in ("1", "2"):
        pairs_df = lookup_join(
            pairs_df,
            indexed_df.select(
                col("id").alias(f"id_{side}"), row_struct.alias(f"row_{side}")
            ),
            f"id_{side}",
        )
    a = least("row_1", "row_2")
    b = greatest("row_1", "row_2")
    scored_df = pairs_df.withColumn(
        "distance",
        evaluate_once(
            bounded_edit_distance(col("row_1")[column], col("row_2")[column])
        ),
    )
    return scored_df.filter(col("distance") > 0).select(
        *(a[name].alias(f"{name}_a") for name in df.columns),
        *(b[name].alias(f"{name}_b") for name in df.columns),
        "distance",
    )
