"""Tests for the tables that intake validation writes, as opposed to the status reports it returns."""

from docshred.jobs.intake import (
    QUARANTINED_FILES,
    QUARANTINED_MESSAGES,
    load_whole_files,
    validate_messages,
)
from docshred.operators.shred import union_table_rows
from docshred.plans.policy import POLICY
from docshred.sources.tables import read_messages, read_uploads
from tests import brute_force, odd_data
from tests.compare import assert_same_rows


def test_loads_only_accepted_files_and_quarantines_rejected_files_unchanged(
    spark, odd_dir, tmp_path
):
    tables = load_whole_files(read_uploads(spark, odd_dir), str(tmp_path / "out"))
    statuses = {
        file_id: status
        for file_id, _, status, *_ in brute_force.accept_whole_files(odd_dir)
    }
    uploads = brute_force.group_by_key(
        (statuses[row["file_id"]], row) for row in odd_data.uploads()
    )

    accepted_dir = odd_data.write_data_folder(
        tmp_path / "loaded", {"message_files": uploads["loaded"]}
    )
    assert brute_force.shred_files_to_tables(
        accepted_dir
    ) < brute_force.shred_files_to_tables(odd_dir)
    assert_same_rows(
        union_table_rows(tables, POLICY),
        brute_force.shred_files_to_tables(accepted_dir),
    )
    assert_same_rows(
        tables[QUARANTINED_FILES], [row.values() for row in uploads["rejected"]]
    )


def test_quarantines_messages_unchanged_with_rejection_reason(spark, odd_dir, tmp_path):
    messages = read_messages(spark, odd_dir)
    quarantine = validate_messages(messages, str(tmp_path))[QUARANTINED_MESSAGES]
    statuses = {
        message_id: status
        for message_id, _, status, *_ in brute_force.quarantine_bad_messages(odd_dir)
    }
    with_status = {
        (*row.values(), statuses[row["message_id"]])
        for row in odd_data.generate_messages()
    }
    assert_same_rows(
        quarantine.select(*messages.columns, "status"),
        [row for row in with_status if row[-1] != "ok"],
    )
