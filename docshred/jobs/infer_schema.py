"""Infer a schema from the data and run the main load job with it."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docshred.jobs.load_files import load_xml_files
from docshred.operators.inference import profile_paths, propose_layout
from docshred.operators.parse import parse_elements
from docshred.plans.layout import Element
from docshred.plans.limits import SchemaTooLarge
from docshred.plans.policy import POLICY, ROW_TAG
from docshred.plans.tables import ShredPlan, Table
from docshred.session import small_tasks
from docshred.sinks.parquet import write_tables
from docshred.sources.feeds import message_elements
from docshred.sources.xml_files import read_documents
from docshred.storage import Storage, join, require_output_outside_source

log = logging.getLogger(__name__)

SCHEMA_FILE = "schema.json"
PATH_PROFILE = "path_profile"


def _save_schema(spark: SparkSession, layout: Element, output: str) -> None:
    Storage(spark, output).write_text(
        join(output, SCHEMA_FILE), json.dumps(layout.entry_type.jsonValue(), indent=1)
    )


def _get_field_names(layout: Element) -> set[str]:
    return {path.rpartition("/")[2] for path in layout.paths}


def propose_message_schema(messages: DataFrame, output: str) -> DataFrame:
    """Write a profile of every path in the requests, and save the inferred Spark schema as ``schema.json``.

    Load that file with ``StructType.fromJson``. If the schema would be too large, the file contains the error
    instead, never a partial schema. Returns the profile, which is complete in either case.
    """
    profile = profile_paths(message_elements(messages), lossless=False)
    profile = write_tables({PATH_PROFILE: profile}, output)[PATH_PROFILE]
    try:
        layout = propose_layout(profile, ROW_TAG).with_unique_fields(
            _get_field_names(POLICY.layout)
        )
        _save_schema(messages.sparkSession, layout, output)
    except SchemaTooLarge as error:
        log.warning("no Spark schema is proposed: %s", error)
        Storage(messages.sparkSession, output).write_text(
            join(output, SCHEMA_FILE), json.dumps({"error": str(error)})
        )
    return profile


def _with_table_elements(inferred: Element, plan: ShredPlan, table: Table) -> Element:
    """Make each table's element a struct, so that an empty element still produces a row.

    Falls back to the declared fields when the element is missing from the documents or inferred as a scalar.
    """
    if inferred.is_scalar:
        declared = plan.element(table)
        inferred = replace(
            inferred, children=declared.children, attributes=declared.attributes
        )
    children = {child.tag: child for child in inferred.children}
    for child_table in plan.children(table):
        element = children.get(child_table.tag)
        children[child_table.tag] = (
            _with_table_elements(element, plan, child_table)
            if element
            else plan.element(child_table)
        )
    return replace(inferred, children=tuple(children.values()))


def infer_plan(profile: DataFrame, plan: ShredPlan = POLICY) -> ShredPlan:
    """Return a plan with the same tables and a layout inferred from the path profile."""
    layout = _with_table_elements(
        propose_layout(profile, plan.layout.tag), plan, plan.root
    )
    layout = layout.with_unique_fields(_get_field_names(plan.layout))
    leading_members = tuple(
        name for name in plan.leading_members if name in layout.entry_type.names
    )
    return ShredPlan(layout, plan.tables, leading_members)


def load_with_inferred_schema(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Run the main load job with an inferred schema, at the cost of one extra pass over the files.

    Every tag and attribute becomes a typed column of its enclosing table, or an array column if it ever
    repeats. Keys hash the inferred values, so they match only between loads that inferred the same
    schema. The schema is saved alongside the tables as ``schema.json``. If it would be too large to plan,
    ``SchemaTooLarge`` is raised before anything is written.
    """
    require_output_outside_source(spark, source, output)
    documents = parse_elements(
        read_documents(spark, source, ROW_TAG).filter("closed"), "xml", ROW_TAG
    )
    with small_tasks(spark):
        plan = infer_plan(profile_paths(documents))
    tables = load_xml_files(spark, source, output, plan)
    _save_schema(spark, plan.layout, output)
    return tables
