"""Check that larger inputs increase the task count rather than the task size."""

import tracemalloc
from string import ascii_letters

import pyarrow as pa
import pytest

from docshred import queries
from docshred.functions.xml_tree import parse_roots
from docshred.jobs import resume, upsert, verify
from docshred.jobs.infer_schema import load_with_inferred_schema
from docshred.jobs.load_dynamic import collect_sections
from docshred.operators import near_match
from docshred.plans.policy import POLICY, ROW_TAG
from docshred.session import TASK_BYTES, settings, small_tasks
from docshred.sources.tables import read_messages, read_requests
from docshred.workspace import create_small_dataframe
from tests.tasks import (
    TINY_SCANS_CONF,
    TINY_TASKS_CONF,
    max_cached_partition_fraction,
    max_partition_fraction,
    max_tasks_per_stage,
)

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(
    ("chosen", "used"), [("64MB", TASK_BYTES), ("16k", 16_384), ("100b", 100)]
)
def test_small_tasks_caps_advisory_size_until_last_context_exits(spark, chosen, used):
    with settings(spark, {ADVISORY_SIZE_SETTING: chosen}):
        overlapping_context = small_tasks(spark)
        overlapping_context.__enter__()
        with pytest.raises(KeyError), small_tasks(spark):
            overlapping_context.__exit__(None, None, None)
            assert spark.conf.get(ADVISORY_SIZE_SETTING) == str(used)
            raise KeyError
        assert spark.conf.get(ADVISORY_SIZE_SETTING) == chosen


def test_role_prediction_task_count_scales_with_input(spark, sample_dir):
    with settings(spark, TINY_TASKS_CONF):
        assert (
            max_tasks_per_stage(
                spark, lambda: queries.predict_name_roles(spark, sample_dir).collect()
            )
            > 8
        )


def test_load_verification_caches_small_partitions(spark, sample_dir):
    assert (
        max_cached_partition_fraction(
            spark, lambda: queries.verify_loaded_tables(spark, sample_dir)
        )
        < 1 / 8
    )


def test_upsert_caches_small_partitions(spark, sample_dir):
    assert (
        max_cached_partition_fraction(
            spark, lambda: queries.upsert_revised_requests(spark, sample_dir)
        )
        < 1 / 8
    )


@pytest.fixture
def outgrown_partitions(spark, monkeypatch):
    """Simulate a very large input by making the sample data need more shuffle partitions than the default."""
    monkeypatch.setattr("docshred.session.SHUFFLE_PARTITIONS_PER_CORE", 1)
    with settings(spark, TINY_TASKS_CONF | TINY_SCANS_CONF):
        yield


def test_nested_small_tasks_use_largest_initial_partition_count(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with small_tasks(spark), small_tasks(spark, 900), small_tasks(spark, 300):
        assert spark.conf.get(config_key) == "900"
    assert spark.conf.get(config_key, None) is None


def test_load_shuffle_partition_count_scales_with_input(
    spark, sample_dir, tmp_path, outgrown_partitions
):
    requests_df = read_requests(spark, sample_dir)
    assert (
        max_cached_partition_fraction(
            spark, lambda: resume.resume_load(requests_df, str(tmp_path))
        )
        < 1 / 8
    )


def test_key_verification_task_count_scales_with_input(
    spark, sample_dir, monkeypatch, outgrown_partitions
):
    partition_fractions = []
    original_tallies = verify._tallies

    def spy_on_tallies(*args):
        partition_fractions.append(max_partition_fraction(original_tallies(*args)))
        return original_tallies(*args)

    monkeypatch.setattr(verify, "_tallies", spy_on_tallies)
    report = queries.verify_loaded_tables(spark, sample_dir).collect()
    assert all(row.expected_rows == row.written_rows > 0 for row in report)
    assert max(partition_fractions) < 1 / 8


def test_upsert_origin_report_task_count_scales_with_input(
    spark, sample_dir, outgrown_partitions
):
    assert (
        max_partition_fraction(queries.upsert_revised_requests(spark, sample_dir))
        < 1 / 8
    )


def test_upsert_caches_rows_once_in_small_partitions(
    spark, sample_dir, monkeypatch, outgrown_partitions
):
    cached_dfs, original_cached = [], upsert.cached

    def spy_on_cached(df, **options):
        cached_dfs.append(df)
        return original_cached(df, **options)

    monkeypatch.setattr(upsert, "cached", spy_on_cached)
    assert (
        max_cached_partition_fraction(
            spark, lambda: queries.upsert_revised_requests(spark, sample_dir)
        )
        < 1 / 8
    )
    assert sum(f"rows_of_{POLICY.root.stem}" in df.columns for df in cached_dfs) == 1


def test_signature_count_grows_linearly_with_branch_points(spark, monkeypatch):
    max_counts = []
    original_signatures = near_match._signatures

    def spy_on_signatures(df):
        max_counts.append(
            max(
                count
                for _, count in original_signatures(df).groupBy("id").count().collect()
            )
        )
        return original_signatures(df)

    monkeypatch.setattr(near_match, "_signatures", spy_on_signatures)
    text = ascii_letters
    misspelt = ascii_letters.replace("c", "").replace("X", "?")
    variants = [
        variant
        for i in range(len(text))
        for variant in (text[:i] + f"{i:03}" * 4, f"{i:03}" * 4 + text[i:])
    ]
    pairs_df = near_match.find_similar_pairs(
        create_small_dataframe(
            spark, list(zip([text, misspelt, *variants])), "text string"
        ),
        "text",
    )
    assert [tuple(pair) for pair in pairs_df.collect()] == [(text, misspelt, 2)]
    assert max(max_counts) < 20 * len(text)


def test_collect_sections_task_count_scales_with_input(spark, sample_dir):
    def run_collect_sections():
        with collect_sections(read_messages(spark, sample_dir), by_content=False):
            pass

    with settings(spark, TINY_TASKS_CONF):
        assert max_tasks_per_stage(spark, run_collect_sections) > 8


def test_inferred_schema_load_coalesces_small_files_in_both_passes(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    source.mkdir()
    for number in range(640):
        (source / f"{number}.xml").write_text(
            f"<{ROW_TAG}><RequId>{number}</RequId></{ROW_TAG}>"
        )
    assert (
        max_tasks_per_stage(
            spark, lambda: load_with_inferred_schema(spark, str(source), str(output))
        )
        <= 8
    )
    assert spark.read.parquet(str(output / POLICY.root.name)).count() == 640


def test_parsing_does_not_copy_entire_batch():
    texts = pa.array([f"<a>{'x' * 50_000}</a>", None, "<a>"] * 200)
    tracemalloc.start()
    try:
        parsed = [root is not None for root in parse_roots(texts)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parsed == [True, False, False] * 200
    assert peak_bytes < texts.nbytes / 2
