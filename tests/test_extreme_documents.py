"""Test that very deep, long or wide (many unique tags) documents load completely or are rejected."""

from datetime import UTC, datetime

import pytest

from docshred import queries
from docshred.jobs.infer_schema import load_with_inferred_schema
from docshred.jobs.load_dynamic import load_dynamic
from docshred.jobs.load_unknown import load_unknown_layout
from docshred.operators.parse import parse_elements
from docshred.operators.path_shred import REJECTED_MESSAGES
from docshred.plans import policy
from docshred.plans.limits import MAX_PATHS, SchemaTooLarge
from docshred.sources.tables import read_messages
from docshred.workspace import create_small_dataframe
from tests import odd_data
from tests.compare import assert_same_rows, collect_rows
from tests.odd_data import names, request
from tests.test_load_by_path import assert_lossless_load

DEPTH = 200
DEEP_DOCUMENT = request("<Ext>" * DEPTH + "bottom" + "</Ext>" * DEPTH)
LONG_DOCUMENT = names(
    *(f"<NameInfo id='{i % 7}'><CommlName id='{i}'/></NameInfo>" for i in range(3000))
)
WIDE_DOCUMENT = names(
    *(f"<NameInfo><Own{i}>{i}</Own{i}></NameInfo>" for i in range(1000))
)


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory) -> str:
    received_at = datetime(2025, 8, 1, tzinfo=UTC)
    messages = [
        {"message_id": i, "received_at": received_at, "payload": text}
        for i, text in enumerate([DEEP_DOCUMENT, LONG_DOCUMENT, WIDE_DOCUMENT])
    ]
    return odd_data.write_data_folder(
        tmp_path_factory.mktemp("extreme"), {"policy_messages": messages}
    )


def test_unknown_layout_load_is_lossless(spark, extreme_dir, tmp_path):
    load_unknown_layout(read_messages(spark, extreme_dir), str(tmp_path))
    assert assert_lossless_load(tmp_path, extreme_dir) == set()


def test_dynamic_load_creates_one_column_per_distinct_tag(spark, extreme_dir, tmp_path):
    tables = load_dynamic(read_messages(spark, extreme_dir), str(tmp_path))
    assert {f"Own{i}" for i in range(1000)} < set(
        tables[policy.COMMERCIAL_NAMES.name].columns
    )


def test_creates_table_for_rare_root_among_thousands_of_paths(spark, tmp_path):
    wide_payload = request("".join(f"<T{i}/>" for i in range(2100)))
    messages_df = create_small_dataframe(
        spark,
        [(1, wide_payload), (2, wide_payload), (3, "<Boat>7</Boat>")],
        "message_id bigint, payload string",
    )
    tables = load_unknown_layout(messages_df, str(tmp_path))
    assert collect_rows(tables["Boat"].select("Boat")) == [(7,)]
    assert tables[REJECTED_MESSAGES].isEmpty()


@pytest.mark.parametrize(
    "around",
    [
        "<Ext>" * 40 + "{}" + "</Ext>" * 40,
        "".join(f"<T{i}>x</T{i}>" for i in range(2000)) + "{}",
    ],
    ids=["deep", "wide"],
)
def test_inferred_schema_load_distinguishes_requests_differing_only_in_last_leaf(
    spark, tmp_path, around
):
    source = odd_data.write_xml_folder(
        tmp_path / "in", *(request(around.format(f"<Z>{value}</Z>")) for value in "ab")
    )
    tables = load_with_inferred_schema(spark, source, str(tmp_path / "out"))
    assert_same_rows(tables[policy.REQUESTS.name].select("Z"), [("a",), ("b",)])


def test_rejects_oversized_schema_before_writing(spark, tmp_path):
    too_wide = names(
        f"<NameInfo>{''.join(f'<T{i}>x</T{i}>' for i in range(MAX_PATHS + 1))}</NameInfo>"
    )
    messages_df = create_small_dataframe(
        spark, [(1, too_wide)], "message_id bigint, payload string"
    )
    output = tmp_path / "out"
    with pytest.raises(SchemaTooLarge, match=f"{MAX_PATHS + 1} different columns"):
        load_dynamic(messages_df, str(output))
    with pytest.raises(SchemaTooLarge, match=f"{MAX_PATHS + 5} different paths"):
        load_unknown_layout(messages_df, str(output))
    with pytest.raises(SchemaTooLarge, match=f"{DEPTH} levels"):
        load_with_inferred_schema(
            spark,
            odd_data.write_xml_folder(tmp_path / "in", DEEP_DOCUMENT),
            str(output),
        )
    assert not output.exists()


def test_parsed_size_grows_linearly_with_nesting_when_path_depth_is_capped(spark):
    def get_parsed_size(depth: int) -> int:
        df = create_small_dataframe(
            spark, [("<a>" * depth + "</a>" * depth,)], "xml string"
        )
        return parse_elements(df, "xml", path_depth=3).toArrow().nbytes

    assert get_parsed_size(8000) < 2.1 * get_parsed_size(4000) < 1_000_000
