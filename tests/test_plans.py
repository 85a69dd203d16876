"""Tests for shuffles and parsing in the physical plans of expensive jobs, with automatic broadcast joins disabled."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from docshred import queries, workspace
from docshred.jobs import evolve_dynamic
from docshred.operators.relate import lookup_join
from docshred.operators.shred import distinct_documents, row_lists, table_rows
from docshred.plans import policy
from docshred.plans.policy import POLICY
from docshred.session import settings
from docshred.sources.tables import read_messages, read_requests
from tests.compare import assert_same_rows, final_plan


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    """Provide a function that runs a query and returns its intermediate table plans, then its final plan."""
    plans, original_write = [], workspace._through

    def record_plan_and_write(df, *args):
        plans.append(final_plan(df))
        return original_write(df, *args)

    def run(query) -> list[str]:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plans.append(final_plan(query(spark, sample_dir)))
        return plans

    monkeypatch.setattr(workspace, "_through", record_plan_and_write)
    return run


def shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "most"),
    [(queries.key_integrity_audit, 14), (queries.rederive_ancestor_keys, 18)],
)
def test_audits_stay_within_shuffle_limit(plans_of, query, most):
    assert sum(map(shuffles, plans_of(query))) <= most


@pytest.mark.parametrize("query", [queries.unusual_message_scores])
def test_structure_reports_parse_in_scan_stage_without_shuffling_payloads(
    spark, plans_of, query, monkeypatch
):
    monkeypatch.setattr("docshred.operators.balance.scan_tasks", lambda scan: 1000)
    parse_plans = [plan for plan in plans_of(query) if "payload" in plan]
    assert parse_plans and not any(map(shuffles, parse_plans))


def test_dynamic_append_does_not_shuffle_cells(plans_of, monkeypatch, tmp_path):
    def append(spark, data_dir):
        evolve_dynamic.append_dynamic(
            read_messages(spark, data_dir), str(tmp_path), "first"
        )
        return spark.range(1)

    write_plans = {}
    monkeypatch.setattr("docshred.operators.balance.scan_tasks", lambda scan: 1000)
    monkeypatch.setattr(
        evolve_dynamic,
        "write_table",
        lambda df, _, name: write_plans.update({name: final_plan(df)}),
    )
    parse_plans = [plan for plan in plans_of(append) if "ArrowEvalPython" in plan]
    table_plans = [
        write_plans[f"{table.name}/{evolve_dynamic.BATCH}=0"] for table in POLICY.tables
    ]
    assert parse_plans and not any(map(shuffles, parse_plans + table_plans))


def test_unknown_layout_is_parsed_once(plans_of):
    assert "".join(plans_of(queries.shred_unknown_layout)).count("ArrowEvalPython") == 1


def test_unknown_layout_key_generation_avoids_interpreted_higher_order_functions(
    plans_of,
):
    (parse_plan,) = [
        plan
        for plan in plans_of(queries.shred_unknown_layout)
        if "ArrowEvalPython" in plan
    ]
    assert "lambdafunction" not in parse_plan


def test_table_rows_prunes_cached_columns_of_other_tables(spark, sample_dir):
    with workspace.cached(
        row_lists(distinct_documents(read_requests(spark, sample_dir), POLICY), POLICY)
    ) as cached_df:
        plan = final_plan(table_rows(cached_df, policy.NAMES))
    assert re.findall(
        r"rows_of_(\w+)", re.search(r"InMemoryTableScan \[.*?]", plan)[0]
    ) == [policy.NAMES.stem]


@pytest.mark.parametrize(
    "key",
    ["id", "string(id)", "unhex(hex(id + 200))", "date_add(date'2025-01-01', int(id))"],
)
def test_lookup_join_preserves_join_key_and_shuffles_it_once(spark, key):
    df = spark.range(5).select(lit("x").alias("first"), expr(key).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = lookup_join(df, df.select("key"), "key")
        projections = re.findall(
            r"Exchange .*\n.*Project \[(.*)]", final_plan(joined.select("key"))
        )
    assert [projection.count(" AS ") for projection in projections] in ([1], [1, 1])
    assert joined.dtypes == df.dtypes
    assert_same_rows(joined, df)
