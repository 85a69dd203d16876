"""Tests for the generic operators against brute-force references, including skewed keys."""

import random
import re
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from docshred import queries
from docshred.operators.components import MAX_NODES_IN_MEMORY, connected_components
from docshred.operators.near_match import find_similar_pairs, bounded_edit_distance
from docshred.operators.relate import (
    MAX_BROADCAST_KEYS,
    lookup_join,
    drop_existing_keys,
)
from docshred.operators.sequence import with_previous
from docshred.reports.requests import name_contract_pairs
from docshred.reports.requests_sql import NAME_CONTRACT_PAIRS
from docshred.session import settings
from docshred.sources.tables import read_requests
from docshred.workspace import create_small_dataframe
from tests.brute_force import XML_WHITESPACE, collect_tag_texts
from tests.compare import assert_same_rows, final_plan, run_sql, table

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


def test_lookup_join_handles_skew_against_aggregate_on_join_key(spark):
    row_id = col("id")
    facts = spark.range(0, 60_000, 1, 8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("key"),
        sha1(row_id.cast("string")).alias("load"),
    )
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        totals = lookup_join(facts, facts.groupBy("key").count(), "key").agg(
            F.sum("count"), F.max("load")
        )
        assert "skew=true" in final_plan(totals)
    assert totals.first()[0] == 20_000**2 + 40_000


@pytest.mark.parametrize("claimed_rows", [5, MAX_BROADCAST_KEYS + 1])
def test_drop_existing_keys_broadcasts_only_small_batches(spark, claimed_rows):
    with settings(spark, NO_BROADCAST):
        new_rows = drop_existing_keys(
            spark.range(998, 1003), spark.range(1000), "id", claimed_rows
        )
        plan = final_plan(new_rows)
    assert ("Broadcast" in plan, "Exchange hashpartitioning" in plan) == (
        claimed_rows == 5,
        claimed_rows != 5,
    )
    assert_same_rows(new_rows, [(1000,), (1001,), (1002,)])


def test_name_contract_pairs_are_complete_with_small_slices(spark, odd_dir):
    pairs = name_contract_pairs(read_requests(spark, odd_dir), pairs_per_slice=3)
    assert_same_rows(pairs, run_sql(odd_dir, NAME_CONTRACT_PAIRS))


def test_with_previous_spans_range_partitions_of_hot_key(spark):
    rng = random.Random(4)
    events = sorted(
        (rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]), ts) for ts in range(900)
    )
    lagged = [
        None,
        *(
            ts if key == next_key else None
            for (key, ts), (next_key, _) in zip(events, events[1:])
        ),
    ]
    df = create_small_dataframe(
        spark, rng.sample(events, len(events)), "key string, at int"
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        actual = with_previous(df, "key", ["at"]).select(
            "key", "at", col("previous.at").alias("before")
        )
        assert_same_rows(
            actual,
            [(*event, previous_ts) for event, previous_ts in zip(events, lagged)],
        )


@pytest.mark.parametrize("nodes_in_memory", [16, MAX_NODES_IN_MEMORY])
def test_connected_components_of_long_chains_stars_and_cycles(spark, nodes_in_memory):
    nodes = random.Random(5).sample(range(10_000), 900)
    chain = nodes[:500]
    star = nodes[500:800]
    cycle = nodes[800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    df = create_small_dataframe(spark, edges + edges[::7], "a int, b int")
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(connected_components(df, "a", "b", nodes_in_memory), expected)


def edit_distance(a: str, b: str, limit: int = 2) -> int:
    """Return the Levenshtein distance, capped at ``limit + 1``."""
    if a == b:
        return 0
    if limit == 0 or abs(len(a) - len(b)) > limit:
        return limit + 1
    prefix_len = next(
        (pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return 1 + min(
        edit_distance(a[prefix_len + i :], b[prefix_len + j :], limit - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def close_pairs(texts):
    return [
        (a, b, distance)
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]


@pytest.mark.parametrize(
    ("alphabet", "longest", "count"),
    [("ab", 6, 126), ("ab\U00020bb7", 7, 300), ("ab", 12, 60)],
)
def test_similar_pairs_match_brute_force(spark, alphabet, longest, count):
    words = [
        "".join(letters)
        for size in range(1, longest + 1)
        for letters in product(alphabet, repeat=size)
    ]
    texts = random.Random(6).sample(words, count) + [
        "long " * 400 + suffix for suffix in ("a", "ab", "ba", "abcde")
    ]
    actual = find_similar_pairs(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
    )
    assert_same_rows(actual, close_pairs(texts))


def test_bounded_edit_distance_is_exact_up_to_two_at_any_length(spark):
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("a\U00020bb7", repeat=size)
    ]
    padding = "x" * 30_000
    pairs = [
        *product(words, repeat=2),
        (f"a{padding}b", f"c{padding}"),
        (f"a{padding}b{padding}c", f"{padding}d{padding}"),
    ]
    actual = create_small_dataframe(spark, pairs, "a string, b string").withColumn(
        "d", bounded_edit_distance(col("a"), col("b"))
    )
    assert_same_rows(
        actual,
        [
            (a, b, edit_distance(a, b) if edit_distance(a, b) <= 2 else None)
            for a, b in pairs
        ],
    )


def test_finds_similar_pairs_in_long_texts_with_edits_at_any_position(spark):
    base = "".join(random.Random(8).choices(ascii_lowercase, k=102_400))
    texts = [
        base,
        base[:-2],
        *(
            base[:pos] + "#" + base[pos + 1 :]
            for pos in (0, 511, 512, 513, 60_000, 102_400)
        ),
    ]
    actual = find_similar_pairs(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        "text",
    )
    assert_same_rows(actual, close_pairs(texts))


def test_similar_agency_names_match_brute_force(spark, data_dir):
    lower_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    raw_names = [
        text
        for row in table(data_dir, "parsed_requests")
        for text in collect_tag_texts(row["doc"], "CommercialName")
    ]
    counts = Counter(
        re.sub(
            f"[{XML_WHITESPACE}]+", " ", text.split(":", 1)[-1].translate(lower_map)
        ).strip(" ")
        for text in raw_names
    )
    expected = [
        (a, b, distance, counts[a], counts[b])
        for a, b, distance in close_pairs(counts.keys() - {""})
    ]
    assert_same_rows(queries.similar_agency_names(spark, data_dir), expected)
