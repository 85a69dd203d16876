"""Tests for incremental appends to the eight tables, resuming failed loads, and load verification."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from docshred import queries
from docshred.jobs import append
from docshred.jobs.compact import compact_tables
from docshred.jobs.resume import COMMIT_MARKER, resume_load
from docshred.jobs.verify import MISMATCH_COLUMNS, verify_load
from docshred.plans import policy
from docshred.plans.policy import POLICY
from docshred.sinks.parquet import write_table
from docshred.sources.tables import read_requests
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    parquet_file_mtimes,
    corrupt_files,
    table,
    written_rows,
)


class SimulatedFailure(Exception):
    pass


def make_failing_save(failing_table):
    def save(df, folder, name, *options):
        if name == failing_table:
            write_table(df.limit(3), folder, name, *options)
            raise SimulatedFailure
        write_table(df, folder, name, *options)

    return save


def get_fault_counts(requests, folder) -> dict:
    report = verify_load(requests, str(folder)).collect()
    return {
        (row.table_name, fault): row[fault]
        for row in report
        for fault in MISMATCH_COLUMNS
        if row[fault]
    }


@pytest.fixture
def requests(spark, odd_dir):
    return read_requests(spark, odd_dir)


def test_retry_completes_partial_batch_and_replay_is_idempotent(
    requests, tmp_path, monkeypatch
):
    output = str(tmp_path)
    request_no = col("request_no")
    append.append_requests(requests.filter(request_no < 500), output, "first")
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(append, "write_table", make_failing_save(policy.NAMES.name))
        append.append_requests(requests.filter(request_no > 300), output, "second")
    append.append_requests(
        requests.filter(request_no > 1000), output, "another that overlaps it"
    )
    append.append_requests(requests.filter(request_no > 300), output, "second")
    assert get_fault_counts(requests, tmp_path) == {}

    mtimes = parquet_file_mtimes(tmp_path)
    append.append_requests(requests, output, "everything again")
    assert parquet_file_mtimes(tmp_path) == mtimes


def test_append_ignores_uncommitted_task_files_from_killed_job(spark, tmp_path):
    stale_task_dir = (
        tmp_path
        / "numbers"
        / "_temporary"
        / "0"
        / "task_202501010000000000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), stale_task_dir / "part-00000-killed.parquet")
    write_table(spark.range(2), str(tmp_path), "numbers", mode="append")
    assert sorted(row["id"] for row in written_rows(tmp_path / "numbers")) == [0, 1]


def test_late_requests_append_only_to_their_month_partitions(requests, tmp_path):
    is_late = (
        col("doc.TransactionRequestDt._VALUE").cast("string").eqNullSafe("2025-03-09")
    )
    append.append_requests(
        requests.filter(~is_late), str(tmp_path), "first", by_month=True
    )
    before = parquet_file_mtimes(tmp_path)
    report = append.append_late_requests(requests, str(tmp_path), "late")
    after = parquet_file_mtimes(tmp_path)

    assert before.items() <= after.items()
    assert {path.parent.name for path in after.keys() - before.keys()} == {
        "request_month=2025-03"
    }
    assert {row.request_month for row in report.collect() if row.touched} == {"2025-03"}
    assert get_fault_counts(requests, tmp_path) == {}


def test_append_by_month_prunes_other_partitions(requests, tmp_path):
    in_march = (
        col("doc.TransactionRequestDt._VALUE").cast("string").startswith("2025-03")
    )
    append.append_requests(
        requests.filter(col("request_no") < 700), str(tmp_path), "first", by_month=True
    )
    corrupt_files(
        path
        for path in parquet_file_mtimes(tmp_path)
        if path.parent.name != "request_month=2025-03"
    )
    batch_counts = append.append_requests(
        requests.filter(in_march), str(tmp_path), "march", by_month=True
    )
    assert {
        name: len(written_rows(tmp_path / name / "request_month=2025-03"))
        for name in batch_counts
    } == batch_counts


def test_compaction_merges_files_per_partition_and_preserves_rows(
    spark, requests, tmp_path
):
    appended = tmp_path / "appended"
    compacted = tmp_path / "compacted"
    for limit in (600, 10_000):
        append.append_requests(
            requests.filter(col("request_no") < limit),
            str(appended),
            str(limit),
            by_month=True,
        )
    report = compact_tables(
        spark, str(appended), str(compacted), [append.MONTH]
    ).collect()

    before = parquet_file_mtimes(appended)
    after = parquet_file_mtimes(compacted)
    assert len(after) == len({path.parent for path in before}) < len(before)
    assert [
        sum(row[metric] for row in report) for metric in ("files_before", "files_after")
    ] == [len(before), len(after)]
    assert all(row.rows_before == row.rows_after for row in report)
    assert get_fault_counts(requests, compacted) == {}


def test_resume_writes_only_uncommitted_tables(requests, tmp_path):
    with pytest.raises(SimulatedFailure):
        resume_load(requests, str(tmp_path), save=make_failing_save(policy.NAMES.name))
    committed_mtimes = parquet_file_mtimes(tmp_path / policy.REQUESTS.name)

    attempts = resume_load(requests, str(tmp_path))
    assert (attempts[policy.REQUESTS.name], attempts[policy.NAMES.name]) == (1, 2)
    assert parquet_file_mtimes(tmp_path / policy.REQUESTS.name) == committed_mtimes
    assert get_fault_counts(requests, tmp_path) == {}

    mtimes = parquet_file_mtimes(tmp_path)
    assert resume_load(requests, str(tmp_path)) == attempts
    assert parquet_file_mtimes(tmp_path) == mtimes


def test_resume_rewrites_tables_with_changed_input_or_missing_files(requests, tmp_path):
    resume_load(requests.filter(col("request_no") < 100), str(tmp_path))
    assert set(resume_load(requests, str(tmp_path)).values()) == {2}

    min(parquet_file_mtimes(tmp_path / policy.PARTIES.name)).unlink()
    (tmp_path / policy.ITEM_IDS.name / COMMIT_MARKER).unlink()
    rewritten = {
        name
        for name, attempt in resume_load(requests, str(tmp_path)).items()
        if attempt == 3
    }
    assert rewritten == {policy.PARTIES.name, policy.ITEM_IDS.name}


def test_full_load_passes_verification(spark, data_dir):
    docs = [row["doc"] for row in table(data_dir, "parsed_requests") if row["doc"]]
    keys = {
        row[:2]
        for doc in docs
        for row in brute_force.table_rows(
            doc, brute_force.sha1(brute_force.doc_json(doc))
        )
    }
    row_counts = {
        spec.name: sum(name == spec.name for name, _ in keys) for spec in POLICY.tables
    }
    expected = [(name, count, count, 0, 0, 0, 0) for name, count in row_counts.items()]
    assert_same_rows(queries.verify_loaded_tables(spark, data_dir), expected)


def test_verification_detects_each_mismatch_type(requests, tmp_path):
    resume_load(requests, str(tmp_path))
    producers = policy.PRODUCERS
    folder = tmp_path / policy.PRODUCERS.name
    original = pq.read_table(folder)
    _, duplicate, modified, *others = original.to_pylist()
    unexpected = {**duplicate, producers.primary_key: "stranger"}
    corrupted = [
        duplicate,
        duplicate,
        {**modified, policy.REQUESTS.foreign_key: "elsewhere"},
        unexpected,
        *others,
    ]
    for path in parquet_file_mtimes(folder):
        path.unlink()
    pq.write_table(
        pa.Table.from_pylist(corrupted, original.schema), folder / "damaged.parquet"
    )
    assert get_fault_counts(requests, tmp_path) == {
        (producers.name, fault): 1 for fault in MISMATCH_COLUMNS
    }
