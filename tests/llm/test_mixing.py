"""Tests for source mixing with balanced sampling (the cube method)."""

import random
from collections import Counter

import numpy as np
import pytest

from docshred.llm import queries
from docshred.llm.mixing import (
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
    build_cyclic_weights,
)
from docshred.llm.queries_sql import SOURCE_TARGETS
from docshred.session import settings
from docshred.workspace import create_small_dataframe
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm import plain
from tests.llm.corpus import make_documents

SIZES = np.array([900.0, 400, 300, 120, 120, 80, 50, 20, 7, 0])
BALANCING_VARIABLES = np.column_stack([SIZES, np.ones(len(SIZES))])


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    inclusion_probs = np.linspace(0.15, 0.85, len(SIZES))
    rng = np.random.default_rng(1)
    samples = np.array(
        [
            run_flight_phase(inclusion_probs, BALANCING_VARIABLES, rng)
            for _ in range(3000)
        ]
    )
    assert np.allclose(
        samples @ BALANCING_VARIABLES, inclusion_probs @ BALANCING_VARIABLES
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.abs(samples.mean(axis=0) - inclusion_probs).max() < 0.035


def test_sample_count_is_exact_for_equal_size_documents():
    balancing_variables = np.column_stack([np.full(40, 5.0), np.ones(40)])
    rng = np.random.default_rng(2)
    assert (
        run_landing_phase(
            run_flight_phase(np.full(40, 0.25), balancing_variables, rng),
            balancing_variables,
            rng,
        ).sum()
        == 10
    )


def test_landing_phase_minimizes_word_count_error():
    inclusion_probs = np.array([1, 0, 0.3, 0, 0, 0.4, 1, 0, 0, 0])
    assert run_landing_phase(
        inclusion_probs, BALANCING_VARIABLES, np.random.default_rng(3)
    ).tolist() == [1, 0, 0, 0, 0, 1, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def skewed(spark):
    """Create a skewed corpus with a dominant source, a tiny source that must hit its cap, and a null source."""
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["b"] * 300 + [None] * 200 + ["tiny"] * 3 + ["Z"] * 400
    return make_documents(
        spark, ["w " * int(rng.lognormvariate(3, 1)) for _ in sources], sources=sources
    )


@pytest.mark.parametrize("block_rows", [16, 256])
def test_each_source_meets_word_and_document_targets(skewed, block_rows):
    plan_rows = plan_mix(
        skewed, build_cyclic_weights(skewed, (1, 2, 3)), block_rows=block_rows
    ).collect()
    rows_by_source = group_by_key((row.source, row) for row in plan_rows)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = plain.source_targets(
        sizes, {"Z": 1, "b": 2, "hot": 3, "tiny": 1, None: 2}
    )
    assert len(plan_rows) == skewed.count()
    assert {row.copies for row in rows_by_source["tiny"]} == {3}
    for source, rows in rows_by_source.items():
        sampling_rate = targets[source] / sizes[source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sizes[source], targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 2
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows)


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    weights_df = build_cyclic_weights(skewed, (1, 2, 3))
    baseline = collect_rows(plan_mix(skewed, weights_df).select("doc_id", "copies"))
    assert_same_rows(
        plan_mix(skewed.repartition(7), weights_df).select("doc_id", "copies"), baseline
    )
    assert set(
        collect_rows(plan_mix(skewed, weights_df, seed=1).select("doc_id", "copies"))
    ) != set(baseline)


def test_mix_emits_planned_copies_and_excludes_sources_without_positive_weight(
    spark, skewed
):
    weights_df = create_small_dataframe(
        spark,
        [("b", 1.0), ("b", 2.0), (None, 0.5), ("Z", -1.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(skewed, weights_df, share=0.4)
    mixed_rows = apply_mix(skewed, plan_df).collect()
    planned_copies = {
        (row.doc_id, copy)
        for row in plan_df.collect()
        for copy in range(1, row.copies + 1)
    }
    assert Counter((row.doc_id, row["copy"]) for row in mixed_rows) == Counter(
        planned_copies
    )
    assert {row.source for row in mixed_rows} == {"b", None}


def test_sources_are_numbered_across_range_partitions(spark):
    sources = [*(f"s{i}" for i in range(50)), "é", "\U00020bb7", "\uffee", None]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights_df = build_cyclic_weights(
            make_documents(spark, ["a"] * len(sources), sources=sources), (1, 2, 3)
        )
    assert_same_rows(
        weights_df,
        [
            (source, 1.0 + i % 3)
            for i, source in enumerate([*sorted(sources[:-1]), None])
        ],
    )


def test_sample_mix_plan_matches_sql_and_meets_targets_within_tolerance(
    spark, sample_dir
):
    plan_df = queries.source_mix(spark, sample_dir)
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target"),
        run_sql(sample_dir, SOURCE_TARGETS),
    )
    for rows in group_by_key((row.source, row) for row in plan_df.collect()).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)
