"""Check that stored-table jobs are idempotent and do not modify their input."""

import json
from pathlib import Path

import pytest

from docshred.jobs.export import MANIFEST, StaleExportError, export_by_month
from docshred.jobs.migrate import REQUEST_KEY_MAP, migrate_stored
from docshred.jobs.purge import purge_expired
from docshred.jobs.repair import UNREACHABLE_ROWS, repair_tables
from docshred.jobs.upsert import upsert_requests
from docshred.plans import stored
from docshred.plans.stored import STORED_TABLES
from docshred.queries import KEEP_FROM
from docshred.reports.stored_audits import key_integrity
from docshred.sinks.parquet import WriteError
from docshred.sources.tables import read_requests, read_stored
from tests import brute_force, odd_data
from tests.compare import assert_same_rows, parquet_file_mtimes, written_rows


def read_stored_rows(folder) -> list[tuple]:
    return [
        (table.name, *row.items())
        for table in STORED_TABLES
        for row in written_rows(Path(folder) / table.path)
    ]


JOBS = {
    "repair": lambda spark, requests_df, source, output: repair_tables(
        spark, source, output
    ),
    "purge": lambda spark, requests_df, source, output: purge_expired(
        spark, source, output, KEEP_FROM
    ),
    "upsert": lambda spark, requests_df, source, output: upsert_requests(
        requests_df, source, output
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    job = JOBS[name]
    requests_df = read_requests(spark, odd_dir)
    source_mtimes = parquet_file_mtimes(Path(odd_dir))
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    job(spark, requests_df, odd_dir, first_output)
    job(spark, requests_df, first_output, second_output)
    assert set(read_stored_rows(first_output)) != set(read_stored_rows(odd_dir))
    assert_same_rows(read_stored_rows(second_output), read_stored_rows(first_output))
    assert parquet_file_mtimes(Path(odd_dir)) == source_mtimes
    with pytest.raises(ValueError, match="outside the source"):
        job(spark, requests_df, first_output, first_output)


def test_repair_quarantines_unreachable_rows(spark, odd_dir, tmp_path):
    report = repair_tables(spark, odd_dir, str(tmp_path)).collect()
    quarantined_keys = {
        (row["table_name"], row["row_key"])
        for row in written_rows(tmp_path / UNREACHABLE_ROWS)
    }
    before, after = (
        {(name, key) for name, (_, key), *_ in read_stored_rows(folder)}
        for folder in (odd_dir, tmp_path)
    )
    assert quarantined_keys == before - after
    assert len(quarantined_keys) == sum(row.unreachable for row in report) > 0


def test_purge_does_not_create_orphans(spark, odd_dir, tmp_path):
    repair_tables(spark, odd_dir, str(tmp_path / "sound"))
    purge_expired(spark, str(tmp_path / "sound"), str(tmp_path / "purged"), KEEP_FROM)
    assert not any(
        row.dangling_rows
        for row in key_integrity(read_stored(spark, str(tmp_path / "purged"))).collect()
    )


def test_upsert_maps_values_to_stored_columns(spark, tmp_path):
    doc = brute_force.to_typed_value(brute_force.parse(odd_data.FULL_REQUEST))
    source = odd_data.write_data_folder(
        tmp_path / "in",
        {"parsed_requests": [{**odd_data.generate_requests()[0], "doc": doc}]},
    )
    upsert_requests(read_requests(spark, source), source, str(tmp_path / "out"))
    (row,) = written_rows(tmp_path / "out" / stored.TAX_IDS.path)
    assert list(row) == stored.TAX_IDS.columns
    assert [row[name] for name in stored.TAX_IDS.values] == [
        "t",
        "CORP",
        "t1",
        "00-0000001",
        "",
    ]


def test_migrated_tables_have_valid_keys_and_all_mapped_requests(
    spark, odd_dir, tmp_path
):
    migrate_stored(spark, odd_dir, str(tmp_path))
    migrated = read_stored(spark, str(tmp_path))
    assert all(
        row.row_count == row.distinct_keys > row.dangling_rows == 0
        for row in key_integrity(migrated).collect()
    )
    new_keys = {(row["new_key"],) for row in written_rows(tmp_path / REQUEST_KEY_MAP)}
    assert_same_rows(migrated[stored.REQUESTS.name].select("request_key"), new_keys)


def test_upsert_keeps_existing_orphan_with_incoming_request_key(spark, tmp_path):
    root = brute_force.parse(odd_data.FULL_REQUEST)
    orphan = {"producer_key": "orphan", "request_key": brute_force.request_key(root)}
    incoming = {
        **odd_data.generate_requests()[0],
        "doc": brute_force.to_typed_value(root),
    }
    source = odd_data.write_data_folder(
        tmp_path / "in", {"parsed_requests": [incoming], "stored_producers": [orphan]}
    )
    merged_df = upsert_requests(
        read_requests(spark, source), source, str(tmp_path / "out")
    )
    assert {(row.row_key == "orphan", row.origin) for row in merged_df.collect()} == {
        (True, "kept"),
        (False, "new"),
    }


def exported_rows(folder: Path) -> list[tuple]:
    """Return the rows of all export files found by listing the folder."""
    paths = folder.glob("*/stored_*.snappy.parquet")
    return [
        (path.name.split(".")[0], *row.items())
        for path in paths
        for row in written_rows(path)
    ]


def test_smaller_export_never_mixes_stale_and_new_files(
    spark, sample_dir, odd_dir, tmp_path
):
    export_by_month(spark, sample_dir, str(tmp_path))
    unrelated_file = tmp_path / "unknown" / "notes.snappy.parquet"
    unrelated_file.write_text("someone else's")
    original_mtimes = parquet_file_mtimes(tmp_path)
    with pytest.raises(StaleExportError, match="outdated"):
        export_by_month(spark, odd_dir, str(tmp_path))
    assert parquet_file_mtimes(tmp_path) == original_mtimes

    report = export_by_month(
        spark, odd_dir, str(tmp_path), retire=lambda path: Path(path).unlink()
    ).collect()
    assert parquet_file_mtimes(tmp_path).keys() == {
        unrelated_file,
        *(tmp_path / row.file_path for row in report),
    }
    assert json.loads((tmp_path / MANIFEST).read_text()) == sorted(
        row.file_path for row in report
    )
    export_by_month(spark, odd_dir, str(tmp_path))
    assert_same_rows(exported_rows(tmp_path), set(read_stored_rows(odd_dir)))
    assert unrelated_file.read_text() == "someone else's"
    assert not list(tmp_path.glob("_writing*"))


def test_export_error_includes_file_path(spark, odd_dir, tmp_path):
    (tmp_path / "unknown").write_text("a file where a month's folder should be")
    with pytest.raises(WriteError, match=r"unknown/stored_\w+\.snappy\.parquet"):
        export_by_month(spark, odd_dir, str(tmp_path))
