"""Tests for splitting XML files into documents with whole-file and block reads."""

import bz2
import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from docshred.functions.encodings import INVALID_BYTE
from docshred.session import settings
from docshred.sources.xml_files import (
    MAX_WHOLE_FILE_BYTES,
    records_to_documents,
    list_documents,
    read_documents,
    read_records,
    read_single_documents,
)
from tests import brute_force, odd_data
from tests.compare import assert_same_rows, final_plan, collect_rows, table
from tests.odd_data import TAG, request


def test_documents_match_brute_force(spark, data_dir, tmp_path):
    folder = odd_data.write_xml_files(tmp_path, table(data_dir, "message_files"))
    actual = [
        (int(Path(file).stem), *rest)
        for file, *rest in collect_rows(list_documents(spark, folder, TAG))
    ]
    assert_same_rows(actual, brute_force.split_message_files(data_dir))


@pytest.mark.parametrize("block_bytes", [211, 1024, 1 << 20])
def test_block_read_matches_whole_file_read(spark, odd_files, block_bytes):
    expected = collect_rows(read_documents(spark, odd_files, TAG))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        assert_same_rows(
            read_documents(spark, odd_files, TAG, whole_file_bytes=100), expected
        )


def test_small_chunks_produce_same_documents_in_single_scan(spark, odd_files):
    chunked_df = records_to_documents(
        read_records(spark, odd_files, TAG), TAG, chunk_records=3
    )
    assert_same_rows(chunked_df, read_documents(spark, odd_files, TAG))
    assert final_plan(chunked_df).count("FileScan") == 1


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    records_df = read_records(
        spark, odd_data.write_xml_folder(tmp_path, odd_data.FULL_REQUEST * 400), TAG
    )
    rows_per_partition = collect_rows(
        records_to_documents(records_df, TAG, chunk_records=4)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in rows_per_partition) < 160


def test_message_ids_are_unique_per_file_and_independent_of_base_path(spark, tmp_path):
    def write_and_collect_ids(folder: Path, pattern: str = "") -> set:
        folder.mkdir(parents=True)
        for month in ("may", "june"):
            odd_data.write_xml_folder(folder / month, "<a/>", "<b/>")
        return set(
            collect_rows(
                read_single_documents(spark, f"{folder}{pattern}").select("message_id")
            )
        )

    message_ids = write_and_collect_ids(tmp_path / "here")
    assert len(message_ids) == 4
    assert (
        message_ids
        == write_and_collect_ids(tmp_path / "far" / "away", "/")
        == write_and_collect_ids(tmp_path / "by pattern", "/*/*.xml")
    )


@pytest.mark.parametrize(
    ("suffix", "compress"), [("gz", gzip.compress), ("bz2", bz2.compress)]
)
def test_compressed_files_in_nested_folders_are_split_by_record(
    spark, odd_files, tmp_path, suffix, compress
):
    (tmp_path / "march").mkdir()
    for source_file in Path(odd_files).iterdir():
        (tmp_path / "march" / f"{source_file.name}.{suffix}").write_bytes(
            compress(source_file.read_bytes())
        )
    actual_df = read_documents(spark, str(tmp_path), TAG)
    assert_same_rows(
        actual_df.drop("file"), read_documents(spark, odd_files, TAG).drop("file")
    )
    assert "hashpartitioning(file" in final_plan(actual_df)


@pytest.mark.parametrize("whole_file_bytes", [0, MAX_WHOLE_FILE_BYTES])
def test_detects_file_encoding_from_bom_or_xml_declaration(
    spark, tmp_path, whole_file_bytes
):
    documents = [
        request(f"<RequId>{text}</RequId>") for text in ("Müller", "plain", "§ 5")
    ]
    sniffed_encodings = {
        "utf-8-sig": "UTF-8",
        "utf-16": "UTF-16",
        "utf-32": "UTF-32",
        "utf-16-be": "UTF-16BE",
    }
    declared_encodings = ["ISO-8859-1", "WINDOWS-1252", "GB18030"]
    for codec in [*sniffed_encodings, *declared_encodings]:
        prolog = f"<?xml version='1.0' encoding='{sniffed_encodings.get(codec, codec).lower()}'?>"
        (tmp_path / codec).write_bytes("\n".join([prolog, *documents]).encode(codec))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "97"}):
        actual_df = read_documents(spark, str(tmp_path), TAG, whole_file_bytes).select(
            "encoding", "position", "xml"
        )
        encodings = [*sniffed_encodings.values(), *declared_encodings]
        assert_same_rows(
            actual_df,
            [
                (encoding, *document)
                for encoding in encodings
                for document in enumerate(documents)
            ],
        )


@pytest.mark.parametrize("whole_file_bytes", [0, MAX_WHOLE_FILE_BYTES])
def test_invalid_bytes_are_marked_without_affecting_other_documents(
    spark, tmp_path, whole_file_bytes
):
    # Synthetic corruption: an incorrect encoding declaration, an unknown encoding, and an unpaired surrogate.
    content = request("é") + request("e")
    (tmp_path / "a").write_bytes(
        f"<?xml version='1.0' encoding='UTF-16'?>{content}".encode("latin-1")
    )
    (tmp_path / "b").write_bytes(
        f"<?xml version='1.0' encoding='x-moor'?>{content}".encode("latin-1")
    )
    (tmp_path / "c").write_bytes(
        content.replace("é", "\ud800").encode("utf-16", "surrogatepass")
    )
    actual_df = read_documents(spark, str(tmp_path), TAG, whole_file_bytes).select(
        "position", "xml"
    )
    expected_markers = [
        f"{INVALID_BYTE}E9",
        f"{INVALID_BYTE}E9",
        f"{INVALID_BYTE}00{INVALID_BYTE}D8",
    ]
    assert_same_rows(
        actual_df,
        [*((0, request(text)) for text in expected_markers), *[(1, request("e"))] * 3],
    )
