"""Check that streaming jobs match the brute-force results despite out-of-order data, restarts and batch replays."""

import gzip
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docshred.jobs.load_files import REJECTED_DOCUMENTS, load_xml_files
from docshred.operators.shred import union_table_rows
from docshred.plans.policy import POLICY
from docshred.sinks.keyed_table import KeyedTable
from docshred.sources.tables import read_tables
from docshred.streaming import queue
from docshred.streaming.match_feeds import OBSERVATIONS_TABLE, match_feeds, read_matches
from docshred.streaming.runner import (
    CHECKPOINT_FOLDER,
    read_message_stream,
    read_upload_stream,
)
from docshred.streaming.shred_files import watch_xml_files
from docshred.workspace import create_small_dataframe
from tests import brute_force, odd_data
from tests.compare import assert_same_rows, final_plan, corrupt_files, written_rows


def split_into_batches(rows: list[dict], seed: int) -> list[list[dict]]:
    shuffled = random.Random(seed).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def write_inbox_batch(inbox: Path, table_name: str, rows: list[dict]) -> None:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, odd_data.SCHEMAS[table_name]),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def simulate_crash_before_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output / CHECKPOINT_FOLDER / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            queue.track_latest_requests,
            queue.latest_requests_table,
            brute_force.stream_latest_requests,
        ),
        (
            queue.track_daily_intake,
            queue.daily_intake_table,
            brute_force.stream_intake_by_day,
        ),
        (
            queue.track_unmapped_paths,
            queue.unmapped_alerts_table,
            brute_force.stream_unmapped_alerts,
        ),
        (
            queue.track_request_runs,
            queue.request_runs_table,
            brute_force.stream_dedup_requests,
        ),
    ],
    ids=["latest_requests", "daily_intake", "unmapped_paths", "request_runs"],
)
def test_queue_table_matches_brute_force(
    spark, odd_dir, tmp_path, job, table, expected
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    for batch_index, batch in enumerate(
        split_into_batches(odd_data.generate_messages(), seed=1)
    ):
        write_inbox_batch(inbox, "policy_messages", batch)
        if batch_index:
            job(
                read_message_stream(spark, str(inbox), files_per_batch=1), str(output)
            ).awaitTermination()
            simulate_crash_before_commit(output)
    assert_same_rows(table(str(output)).read(spark), expected(odd_dir))


@pytest.mark.parametrize("ahead", ["policy_messages", "message_files"])
def test_feeds_match_exactly_once_regardless_of_arrival_order(
    spark, odd_dir, tmp_path, ahead
):
    feeds = {
        name: split_into_batches(odd_data.tables()[name], seed=2)
        for name in ("policy_messages", "message_files")
    }
    output = tmp_path / "out"
    for is_first_run in (True, False):
        for name, batches in feeds.items():
            split_index = 3 if name == ahead else 1
            for batch in (
                batches[:split_index] if is_first_run else batches[split_index:]
            ):
                write_inbox_batch(tmp_path / name, name, batch)
        messages_df = read_message_stream(
            spark, str(tmp_path / "policy_messages"), files_per_batch=2
        )
        uploads_df = read_upload_stream(
            spark, str(tmp_path / "message_files"), files_per_batch=2
        )
        match_feeds(messages_df, uploads_df, str(output)).awaitTermination()
        simulate_crash_before_commit(output)
    expected = list(brute_force.stream_match_feeds(odd_dir))
    assert expected
    assert_same_rows(read_matches(spark, str(output)), expected)


def test_file_stream_matches_full_load(spark, odd_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    for batch in split_into_batches(odd_data.uploads(), seed=3):
        watch_xml_files(
            spark, odd_data.write_xml_files(inbox, batch), str(output)
        ).awaitTermination()
        simulate_crash_before_commit(output)
    assert_same_rows(
        union_table_rows(read_tables(spark, str(output)), POLICY),
        brute_force.shred_files_to_tables(odd_dir),
    )
    malformed = [
        xml
        for _, _, xml, well_formed in brute_force.split_message_files(odd_dir)
        if not well_formed
    ]
    assert sorted(
        row["xml"] for row in written_rows(output / REJECTED_DOCUMENTS)
    ) == sorted(malformed)


def test_file_stream_matches_batch_load_for_compressed_and_encoded_files(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    template = "".join(
        odd_data.request(f"<RequId>{{0}} ü{number}</RequId>") for number in range(5)
    )
    (inbox / "whole.gz").write_bytes(gzip.compress(template.format("whole").encode()))
    (inbox / "cut.gz").write_bytes(
        gzip.compress(
            template.format("cut").removesuffix(f"</{odd_data.TAG}>").encode()
        )
    )
    (inbox / "empty.xml").touch()
    (inbox / "wide [1] 5%.xml").write_bytes(template.format("wide").encode("utf-16"))
    watch_xml_files(spark, str(inbox), str(tmp_path / "watched")).awaitTermination()
    streamed_df = union_table_rows(
        read_tables(spark, str(tmp_path / "watched")), POLICY
    )
    assert streamed_df.count() == 14
    assert_same_rows(
        streamed_df,
        union_table_rows(
            load_xml_files(spark, str(inbox), str(tmp_path / "loaded")), POLICY
        ),
    )


def test_file_stream_reads_only_affected_month_partitions(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    march_1, june_1, june_2 = (
        odd_data.request(odd_data.request_date_xml(f"2025-{day}"))
        for day in ("03-01", "06-01", "06-02")
    )
    watch_xml_files(
        spark, odd_data.write_xml_folder(inbox, march_1 + june_1), str(output)
    ).awaitTermination()
    corrupt_files(output.glob("*/request_month=2025-03/*.parquet"))
    (inbox / "more.xml").write_text(june_1 + june_2)
    watch_xml_files(spark, str(inbox), str(output)).awaitTermination()
    assert len(written_rows(output / POLICY.root.name / "request_month=2025-06")) == 2


def test_feed_matching_prunes_period_partitions_between_batch_rows(spark, tmp_path):
    def build_metadata(month: int) -> dict:
        first_day = datetime(2025, month, 1, tzinfo=UTC)
        return {
            "message_id": month,
            "file_id": month,
            "received_at": first_day,
            "landed_at": first_day,
        }

    def run_batch(months: list[int], feed_name: str, **row) -> None:
        write_inbox_batch(
            tmp_path / feed_name,
            feed_name,
            [row | build_metadata(month) for month in months],
        )
        feeds = read_message_stream(
            spark, str(tmp_path / "policy_messages")
        ), read_upload_stream(spark, str(uploads_dir))
        match_feeds(*feeds, str(output)).awaitTermination()

    uploads_dir = tmp_path / "message_files"
    output = tmp_path / "out"
    uploads_dir.mkdir()
    run_batch([1, 6, 12], "policy_messages", payload=odd_data.FULL_REQUEST)
    corrupt_files(
        sorted((output / OBSERVATIONS_TABLE).glob("period=*"))[1].glob("*.parquet")
    )
    run_batch([1, 12], "message_files", content=odd_data.FULL_REQUEST)
    assert_same_rows(
        read_matches(spark, str(output)).select("message_id", "file_id"),
        [(1, 1), (12, 12)],
    )


def test_partitioned_keyed_table_reads_and_merges_only_affected_partitions(
    spark, tmp_path
):
    def create_table() -> KeyedTable:
        return KeyedTable(
            str(tmp_path),
            ["key"],
            "key int, value int",
            partitioned=True,
            snapshot_every=2,
        )

    def build_changes(*rows: tuple):
        return create_small_dataframe(spark, rows, "key int, value int, part string")

    previous_run_table = create_table()
    table = create_table()
    previous_run_table.upsert(
        build_changes((1, 0, "cold"), (2, 0, "hot"), (3, 0, "hot")), 0
    )
    for batch_id in range(1, 6):
        (previous_run_table if batch_id == 1 else table).upsert(
            build_changes((2, batch_id, "hot")), batch_id
        )
    assert_same_rows(table.read(spark), [(1, 0), (2, 5), (3, 0)])
    assert len(list(tmp_path.glob("*/part=cold"))) == 1
    assert [Path(path).name[:7] for path in table.superseded(spark)] == ["batch-1"]

    corrupt_files(tmp_path.glob("*/part=cold/*.parquet"))
    assert_same_rows(
        table.as_of(spark, 5, only=build_changes((2, 9, "hot"), (4, 9, "new"))),
        [(2, 5, "hot")],
    )


def test_keyed_table_retains_and_reads_only_latest_snapshot_and_later_batches(
    spark, tmp_path
):
    table, expected = (
        KeyedTable(str(tmp_path), ["key"], "key int, value int", snapshot_every=3),
        {},
    )
    assert table.read(spark).isEmpty()
    for batch_id, keys in enumerate([(1, 2), (2,), (), (3,), (1, 3)]):
        changes = {
            key: [(key, 10 * batch_id + offset) for offset in range(key)]
            for key in keys
        }
        table.upsert(
            create_small_dataframe(
                spark, [row for rows in changes.values() for row in rows], table.schema
            ),
            batch_id,
        )
        expected |= changes
        assert_same_rows(
            table.read(spark), [row for rows in expected.values() for row in rows]
        )
    assert {
        Path(file).parents[1].name[:7] for file in table.read(spark).inputFiles()
    } == {"batch-3", "batch-4"}
    assert sorted(path.name[:7] for path in tmp_path.glob("batch-*")) == [
        "batch-3",
        "batch-4",
    ]

    single_key_df = table.as_of(
        spark, 4, only=create_small_dataframe(spark, [(3,)], "key int")
    )
    assert_same_rows(single_key_df, expected[3])
    plan = final_plan(single_key_df)
    assert plan.index("Exchange hashpartitioning") < plan.index(
        "LeftSemi"
    ), "keys are picked below the merge"
