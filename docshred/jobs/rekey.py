"""Map old keys to new keys when top-level fields are added to the layout."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, inline, lit, struct, when, zip_with

from docshred.functions.arrays import evaluate_once
from docshred.functions.keys import document_key
from docshred.operators.shred import row_tree, rows_in_tree
from docshred.plans.layout import Element
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan, Table
from docshred.sinks.parquet import write_tables
from docshred.sources.feeds import message_requests

KEY_MAP = "key_map"
REMARK = Element("Remark", text="string")


def write_key_map(
    messages: DataFrame,
    output: str,
    added_fields: tuple[Element, ...] = (REMARK,),
    plan: ShredPlan = POLICY,
) -> DataFrame:
    """Write ``key_map``, mapping each row's ``old_key`` under the plan to its ``new_key`` with ``added_fields``.

    Keys are unchanged for documents without those fields. Otherwise all keys change, as each derives from its parent's.
    Both key trees come from a single parse and have the same shape, so they can be zipped without a join.
    """
    extended_plan = replace(plan, layout=plan.layout.with_children(*added_fields))
    key_changed = col("old_root") != col("doc_key")

    def build_key_pairs(table: Table) -> Column:
        return zip_with(
            rows_in_tree(col("old_tree"), table),
            rows_in_tree(col("new_tree"), table),
            lambda old, new: struct(
                lit(table.name).alias("table_name"),
                old["key"].alias("old_key"),
                new["key"].alias("new_key"),
            ),
        )

    key_map = (
        message_requests(messages, extended_plan)
        .dropDuplicates(["doc_key"])
        .withColumn("old_root", document_key(col("doc"), plan))
        .withColumn("old_tree", evaluate_once(row_tree(plan, key="old_root")))
        .withColumn(
            "new_tree",
            evaluate_once(when(key_changed, row_tree(plan)).otherwise(col("old_tree"))),
        )
        .select(
            inline(concat(*(build_key_pairs(table) for table in plan.tables))),
            key_changed.alias("changed"),
        )
    )
    return write_tables({KEY_MAP: key_map}, output)[KEY_MAP]
