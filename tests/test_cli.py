"""End-to-end tests for every CLI command."""

import re
from pathlib import Path

import pytest

from docshred.cli import QUERIES, main
from docshred.plans import policy
from docshred.workspace import run_concurrently
from tests.compare import written_rows
from tests.odd_data import FULL_REQUEST, request, write_xml_folder

REPO_ROOT = Path(__file__).parents[1]
NAMES_TABLE = policy.NAMES.name
OUTPUT_TABLE_BY_COMMAND = {
    "load {xml} {out} --infer-schema": NAMES_TABLE,
    "load-dynamic {xml} {out}": NAMES_TABLE,
    "append-dynamic {xml} {out}": NAMES_TABLE,
    "load-by-spec {xml} {out} --spec {spec}": "party",
    "load-unknown {xml} {out}": "catalogue",
    "watch {xml} {out}": NAMES_TABLE,
    "screen {data} {out}": "quarantined_messages",
    "accept-files {data} {out}": "quarantined_files",
    "propose-schema {data} {out}": "path_profile",
    "rekey {data} {out} --add Remark Count": "key_map",
    "resume {data} {out}": NAMES_TABLE,
    "append {data} {out} --by-month": NAMES_TABLE,
    "migrate {data} {out}": "request_key_map",
    "upsert {data} {out}": "stored_names.parquet",
    "repair {data} {out}": "unreachable_rows",
    "purge {data} {out} --keep-from 2024-01-01": "stored_names.parquet",
    "export {data} {out}": "unknown/stored_names.snappy.parquet",
    "follow {queue} {out} --table daily-intake": "",
    "match {queue} {out} --uploads {uploads}": "matches",
    "query fanout_profile {data} --output {out}": "",
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory, odd_dir) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("inputs")
    for name in ("policy_messages", "message_files"):
        (folder / name).mkdir()
        (folder / name / "0.parquet").write_bytes(
            (Path(odd_dir) / f"{name}.parquet").read_bytes()
        )
    return {
        "xml": write_xml_folder(folder / "xml", FULL_REQUEST),
        "data": odd_dir,
        "spec": str(REPO_ROOT / "examples" / "extra_sections.json"),
        "queue": str(folder / "policy_messages"),
        "uploads": str(folder / "message_files"),
    }


def test_each_command_writes_its_tables(spark, inputs, tmp_path):
    def run_command(command: str) -> None:
        output = tmp_path / command.split()[0]
        assert (
            main([arg.format(out=output, **inputs) for arg in command.split()], spark)
            == 0
        ), command
        assert written_rows(output / OUTPUT_TABLE_BY_COMMAND[command]), command

    run_concurrently(spark, run_command, OUTPUT_TABLE_BY_COMMAND)


def test_verify_passes_after_load_and_fails_when_source_has_new_records(
    spark, tmp_path
):
    folders = [write_xml_folder(tmp_path / "in", FULL_REQUEST), str(tmp_path / "out")]
    assert main(["load", *folders], spark) == main(["verify", *folders], spark) == 0
    assert main(["compact", folders[1], str(tmp_path / "compacted")], spark) == 0
    assert main(["verify", folders[0], str(tmp_path / "compacted")], spark) == 0
    write_xml_folder(tmp_path / "in", FULL_REQUEST, request("<RequId>new</RequId>"))
    assert main(["verify", *folders], spark) == 1


def test_withdraw_removes_only_rows_from_given_file(spark, tmp_path):
    source = write_xml_folder(
        tmp_path / "in", FULL_REQUEST, request("<RequId>faulty</RequId>")
    )
    output = str(tmp_path / "out")
    assert (
        main(["load", source, output, "--record-sources"], spark)
        == main(["withdraw", "/1.xml", output], spark)
        == 0
    )
    assert main(["verify", f"{source}/0.xml", output], spark) == 0


def test_readme_lists_every_query():
    readme = (REPO_ROOT / "README.md").read_text()
    assert QUERIES.keys() <= set(re.findall(r"`(\w+)`", readme))
