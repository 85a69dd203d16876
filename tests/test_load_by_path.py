"""Tests for loads without a typed layout: dynamic columns, table specifications, and inferred layouts."""

from collections import Counter

import pytest

from docshred.jobs import evolve_dynamic
from docshred.jobs.evolve_dynamic import append_dynamic, read_evolved
from docshred.jobs.load_by_spec import load_by_spec
from docshred.jobs.load_dynamic import unpivot_dynamic_tables, load_dynamic
from docshred.jobs.load_unknown import CATALOGUE, load_unknown_layout
from docshred.operators.path_shred import REJECTED_MESSAGES
from docshred.plans import policy
from docshred.plans.path_tables import (
    EXTRA_SECTIONS,
    ROOT,
    TableEntry,
    sort_topologically,
)
from docshred.plans.policy import POLICY
from docshred.sources.tables import read_messages
from docshred.sources.xml_files import read_single_documents
from docshred.workspace import create_small_dataframe
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    parquet_file_mtimes,
    collect_rows,
    written_rows,
)
from tests.odd_data import FULL_REQUEST, REFORMATTED_REQUEST, names, write_xml_folder


def assert_referential_integrity(folder, table_names):
    """Assert that primary keys are unique and each row's foreign keys exactly match its parent row's keys."""
    tables = [written_rows(folder / name) for name in table_names]
    key_chains = [
        tuple(row[name] for name in row if name[:3] in ("FK_", "PK_"))
        for rows in tables
        for row in rows
    ]
    assert len({chain[-1] for chain in key_chains}) == len(key_chains)
    root_depth = min(map(len, key_chains), default=0)
    assert {chain[:-1] for chain in key_chains if len(chain) > root_depth} <= set(
        key_chains
    )


def test_dynamic_load_is_lossless_and_preserves_referential_integrity(
    spark, odd_dir, tmp_path
):
    tables = load_dynamic(read_messages(spark, odd_dir), str(tmp_path))
    assert_same_rows(
        unpivot_dynamic_tables(tables), brute_force.shred_documents_dynamic(odd_dir)
    )
    assert_referential_integrity(tmp_path, [table.name for table in POLICY.tables])

    payloads = {
        row["message_id"]: row["payload"]
        for row, _ in brute_force.read_unique_messages(odd_dir)
    }
    statuses = {
        message_id: status
        for message_id, _, status, *_ in brute_force.quarantine_bad_messages(odd_dir)
    }
    rejected = [
        (key, payloads[key], status)
        for key, status in statuses.items()
        if status not in ("ok", "bad_date")
    ]
    assert_same_rows(
        tables[REJECTED_MESSAGES].select("message_id", "payload", "fault"), rejected
    )


def test_load_by_spec_preserves_referential_integrity(spark, odd_dir, tmp_path):
    tables = load_by_spec(read_messages(spark, odd_dir), str(tmp_path), EXTRA_SECTIONS)
    assert tables["site_line"].columns[:4] == [
        "FK_root",
        "FK_party",
        "FK_site",
        "PK_site_line",
    ]
    assert_referential_integrity(tmp_path, tables)


@pytest.mark.parametrize(
    ("entries", "complaint"),
    [
        ([], "no table"),
        ([TableEntry("a", "b", "A")], "unknown parent"),
        (
            [TableEntry("a", "b", "A"), TableEntry("b", "a", "B")],
            "never reaches the root",
        ),
        ([TableEntry("a", ROOT, "A"), TableEntry("A", ROOT, "B")], "used twice"),
        ([TableEntry("../a", ROOT, "A")], "must be a letter"),
        ([TableEntry("a", ROOT, "A//B")], "invalid path"),
        ([TableEntry("a", ROOT, "A", {"x": "B/C"})], "invalid source"),
    ],
)
def test_rejects_invalid_spec(entries, complaint):
    with pytest.raises(ValueError, match=complaint):
        sort_topologically(entries)


def test_spec_may_list_children_before_parents():
    assert [entry.name for entry in sort_topologically(EXTRA_SECTIONS[2::-1])] == [
        "party",
        "site",
        "site_line",
    ]


def as_text(value) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def assert_lossless_load(folder, data_dir):
    """Assert each text and attribute of accepted messages round-trips via exactly one cell; return rejected IDs."""
    catalogue = written_rows(folder / CATALOGUE)
    types = {entry["source_path"]: entry["data_type"] for entry in catalogue}
    rejected_ids = {
        row["message_id"] for row in written_rows(folder / REJECTED_MESSAGES)
    }

    actual = Counter()
    for name, columns in brute_force.group_by_key(
        (entry["table_name"], entry) for entry in catalogue
    ).items():
        rows = written_rows(folder / name)
        assert len(rows) == columns[0]["row_count"]
        for row in rows:
            cells = [
                (column["source_path"], row[column["column_name"]])
                for column in columns
            ]
            actual.update(
                (row["message_id"], cell[0], as_text(cell[1]))
                for cell in cells
                if None not in cell
            )

    expected = Counter()
    for row, root in brute_force.read_unique_messages(data_dir):
        for _, path, raw_value in (
            () if row["message_id"] in rejected_ids else root.values()
        ):
            value = (
                raw_value
                if "/@" in path and types[path] == "string"
                else brute_force.clean(raw_value)
            )
            if value is not None:
                expected[row["message_id"], path, value] += 1
    assert actual == expected
    assert_referential_integrity(folder, {entry["table_name"] for entry in catalogue})
    return rejected_ids


def test_unknown_layout_load_is_lossless(spark, data_dir, tmp_path):
    load_unknown_layout(read_messages(spark, data_dir), str(tmp_path))
    malformed_ids = {
        row["message_id"]
        for row, root in brute_force.read_unique_messages(data_dir)
        if root is None
    }
    assert assert_lossless_load(tmp_path, data_dir) == malformed_ids


def make_messages(spark, *payloads, first_id=0):
    return create_small_dataframe(
        spark, list(enumerate(payloads, first_id)), "message_id bigint, payload string"
    )


def test_infers_numeric_type_only_when_values_round_trip(spark, tmp_path):
    payloads = [
        "<a><x>123456789012345678</x><y>0.5</y><z>-0</z></a>",
        "<a><x>1.10</x><y>2.25</y><z>1</z></a>",
    ]
    tables = load_unknown_layout(make_messages(spark, *payloads), str(tmp_path))
    assert_same_rows(
        tables["a"].select("x", "y", "z"),
        [("123456789012345678", 0.5, "-0"), ("1.10", 2.25, "1")],
    )


@pytest.mark.parametrize(
    "load",
    [
        load_dynamic,
        load_unknown_layout,
        lambda *args, **kwargs: load_by_spec(*args, EXTRA_SECTIONS, **kwargs),
    ],
    ids=["dynamic", "unknown", "by_spec"],
)
def test_content_keys_ignore_path_and_formatting_and_deduplicate_documents(
    spark, tmp_path, load
):
    def load_primary_keys(folder: str, *contents: str) -> list:
        messages = read_single_documents(
            spark, write_xml_folder(tmp_path / folder, *contents)
        )
        tables = load(messages, str(tmp_path / f"{folder}-tables"), by_content=True)
        return sorted(
            key
            for df in tables.values()
            for key in collect_rows(df.select(df.colRegex("`PK_.*`")))
        )

    assert (
        load_primary_keys("here", FULL_REQUEST)
        == load_primary_keys("there", "broken", REFORMATTED_REQUEST, FULL_REQUEST)
        != []
    )


def test_schema_evolution_adds_columns_keeps_names_and_recovers_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    first_batch = make_messages(
        spark, names("<NameInfo><alias>a</alias></NameInfo>"), "broken"
    )
    second_batch = make_messages(
        spark, names("<NameInfo><Alias>b</Alias></NameInfo>"), first_id=2
    ).union(first_batch)
    append_dynamic(first_batch, str(tmp_path), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(evolve_dynamic.Storage, "publish_bytes", lambda *_: 1 / 0)
        append_dynamic(second_batch, str(tmp_path), "second")
    assert read_evolved(spark, str(tmp_path))[policy.REQUESTS.name].count() == 1

    append_dynamic(second_batch, str(tmp_path), "second")
    evolved = read_evolved(spark, str(tmp_path))[policy.COMMERCIAL_NAMES.name]
    assert evolved.columns[-3] == "alias"
    assert_same_rows(
        evolved.select(evolved.columns[-3:]), [("a", None, 0), (None, "b", 1)]
    )
    assert len(written_rows(tmp_path / REJECTED_MESSAGES)) == 1

    mtimes = parquet_file_mtimes(tmp_path)
    append_dynamic(second_batch, str(tmp_path), "second")
    assert parquet_file_mtimes(tmp_path) == mtimes
