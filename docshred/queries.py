"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns one DataFrame.

The directory holds the landing tables described in ``docshred.sources.tables``. A query that runs a job
writes to a new work directory and returns the result read from it, so it acts as a dry run and never touches
production output. To persist the tables, call the job directly or use the CLI.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docshred.jobs import (
    append,
    export,
    infer_schema,
    intake,
    migrate,
    purge,
    rekey,
    repair,
    resume,
    upsert,
    verify,
)
from docshred.jobs.evolve_dynamic import evolve_by_quarter
from docshred.jobs.load_by_spec import load_by_spec, spec_rows
from docshred.jobs.load_dynamic import unpivot_dynamic_tables, load_dynamic
from docshred.jobs.load_unknown import CATALOGUE, load_unknown_layout
from docshred.models import name_roles, unusual_structure
from docshred.operators.relate import union_all
from docshred.operators.shred import shred_table
from docshred.plans import policy
from docshred.plans.path_tables import EXTRA_SECTIONS
from docshred.plans.policy import POLICY
from docshred.reports import (
    agencies,
    estimates,
    messages,
    quality,
    requests,
    stored_audits,
    stored_views,
)
from docshred.sources.tables import (
    read_loaded_rows,
    read_loaded_source,
    read_messages,
    read_requests,
    read_stored,
    read_uploads,
)
from docshred.workspace import create_work_folder

KEEP_FROM = date(2024, 1, 1)
LATE_FROM = datetime(2025, 10, 1, tzinfo=UTC)
SCORE_FROM = datetime(2025, 7, 1, tzinfo=UTC)


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct request, keyed by a hash of its full content."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.REQUESTS)


def producer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Producer, with a key derived from its request key."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.PRODUCERS)


def item_id_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agency and insurer codes of each Producer that has them, preserving leading zeros."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.ITEM_IDS)


def party_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per GeneralPartyInfo, the parent element of a Producer's names."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.PARTIES)


def name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per NameInfo, with foreign keys to its request, Producer and party."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.NAMES)


def commercial_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commercial name of every NameInfo, with nulls where it is missing."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.COMMERCIAL_NAMES)


def tax_identity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax identity of each NameInfo that has one."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.TAX_IDENTITIES)


def producer_info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ProducerInfo, with its contract number and sub-code."""
    return shred_table(read_requests(spark, data_dir), POLICY, policy.PRODUCER_INFOS)


def render_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the nested requests back to XML."""
    return requests.render_xml(read_requests(spark, data_dir))


def flat_name_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per name, with all scalar fields of its request, Producer and party."""
    return requests.flat_name_extract(read_requests(spark, data_dir))


def first_tax_identity_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tax identities by NameInfo id within each request."""
    return requests.first_tax_identity_per_id(read_requests(spark, data_dir))


def names_with_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name with the ids and tax numbers of all names in the same array."""
    return requests.names_with_siblings(read_requests(spark, data_dir))


def name_contract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of names and contracts within each Producer."""
    return requests.name_contract_pairs(read_requests(spark, data_dir))


def distinct_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct Producer sections with their occurrence counts."""
    return requests.distinct_producers(read_requests(spark, data_dir))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each request."""
    return requests.revision_diff(read_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests that are missing required data, by validation rule."""
    return quality.validate_requests(read_requests(spark, data_dir))


def repeated_element_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate element ids within each request."""
    return quality.repeated_element_ids(read_requests(spark, data_dir))


def leading_zero_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that would change or collide if cast to a numeric type."""
    return quality.leading_zero_loss(read_requests(spark, data_dir))


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of children per parent for each section."""
    return quality.fanout_profile(read_requests(spark, data_dir))


def agency_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each agency's names."""
    return agencies.agency_name_history(read_requests(spark, data_dir))


def request_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request volume, backdating and lead time by insurer, agency and month."""
    return agencies.request_volume_rollup(read_requests(spark, data_dir))


def agency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agencies into connected components linked by shared tax numbers."""
    return agencies.agency_groups(read_requests(spark, data_dir))


def similar_agency_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match commercial names to find likely misspellings."""
    return agencies.similar_agency_names(read_requests(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages using the declared layout, skipping unparseable ones."""
    return messages.parse_messages(read_messages(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by request content and count their deliveries."""
    return messages.dedup_messages(read_messages(spark, data_dir))


def diagnose_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse error and its location for each message quarantined as malformed."""
    output_tables = intake.validate_messages(
        read_messages(spark, data_dir), create_work_folder(spark, "screen")
    )
    malformed = output_tables[intake.QUARANTINED_MESSAGES].filter(
        col("status") == "malformed"
    )
    return malformed.select(
        "message_id", "sender_id", "problem", "line", "column", "context"
    )


def trace_broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the request in each malformed message was resent or lost."""
    return messages.trace_broken_messages(read_messages(spark, data_dir))


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile request versions between the queue and file feeds by RequId."""
    return messages.reconcile_feeds(
        read_messages(spark, data_dir), read_uploads(spark, data_dir)
    )


def approx_path_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per XML path."""
    return estimates.path_cardinality(read_messages(spark, data_dir))


def approx_active_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active agencies over a rolling 30-day window."""
    return estimates.active_agencies(read_requests(spark, data_dir))


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of message size per month."""
    return estimates.message_sizes(read_messages(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values of each identifier field."""
    return estimates.frequent_values(read_requests(spark, data_dir))


def attach_request_to_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored contracts with their request's id and dates."""
    return stored_views.contracts_with_requests(read_stored(spark, data_dir))


def join_name_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored names to their commercial names and tax identities."""
    return stored_views.name_details(read_stored(spark, data_dir))


def contract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contracts for each agency and insurer pair."""
    return stored_views.contract_roster(read_stored(spark, data_dir))


def request_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per stored request, with aggregates from its child tables."""
    return stored_views.request_wide_view(read_stored(spark, data_dir))


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one nested JSON document per request from the stored tables."""
    return stored_views.rebuild_documents(read_stored(spark, data_dir)).drop("doc")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored table for duplicate, conflicting and orphaned keys."""
    return stored_audits.key_integrity(read_stored(spark, data_dir))


def rederive_ancestor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored row's request and producer keys by following its parent keys."""
    return stored_audits.rederive_ancestor_keys(read_stored(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and length for each stored value column."""
    return stored_audits.column_profile(read_stored(spark, data_dir))


def infer_message_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each request path and whether it is repeated or optional."""
    return infer_schema.propose_message_schema(
        read_messages(spark, data_dir), create_work_folder(spark, "schema")
    )


def rekey_after_schema_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's old key to its new key after adding ``Remark`` to the layout."""
    return rekey.write_key_map(
        read_messages(spark, data_dir), create_work_folder(spark, "rekey")
    )


def append_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests incrementally by quarter and report what each batch appends to the eight tables."""
    return append.load_by_quarter(
        read_requests(spark, data_dir), create_work_folder(spark, "append")
    )


def verify_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then read each table back and reconcile it against the source requests."""
    requests_df = read_requests(spark, data_dir)
    output_dir = create_work_folder(spark, "verify")
    resume.resume_load(requests_df, output_dir)
    return verify.verify_load(requests_df, output_dir)


def locate_load_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and value mismatches between a completed load's dump and its source, with likely causes."""
    return verify.find_mismatches(
        read_loaded_source(spark, data_dir), read_loaded_rows(spark, data_dir)
    )


def upsert_revised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest requests into the stored tables and report the resulting rows by origin."""
    return upsert.upsert_requests(
        read_requests(spark, data_dir), data_dir, create_work_folder(spark, "upsert")
    )


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tables and report what was dropped or corrected."""
    return repair.repair_tables(spark, data_dir, create_work_folder(spark, "repair"))


def migrate_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored tables to content-based keys and return the old-to-new request key mapping."""
    return migrate.migrate_stored(
        spark, data_dir, create_work_folder(spark, "migrate")
    )[migrate.REQUEST_KEY_MAP]


def purge_expired_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge requests dated before ``KEEP_FROM`` and report the deletions per stored table."""
    return purge.purge_expired(
        spark, data_dir, create_work_folder(spark, "purge"), KEEP_FROM
    )


def export_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables by month and return the file manifest."""
    return export.export_by_month(spark, data_dir, create_work_folder(spark, "export"))


def reload_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append requests received at or after ``LATE_FROM`` and report which monthly partitions change."""
    requests_df = read_requests(spark, data_dir)
    output_dir = create_work_folder(spark, "months")
    is_late = col("received_at") >= LATE_FROM
    append.append_requests(
        requests_df.filter(~is_late), output_dir, "first load", by_month=True
    )
    return append.append_late_requests(
        requests_df.filter(is_late), output_dir, "late requests"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accepted and quarantined messages with their validation status."""
    output_tables = intake.validate_messages(
        read_messages(spark, data_dir), create_work_folder(spark, "screen")
    )
    columns = "message_id", "sender_id", "status", "deliveries", "payload_bytes"
    return union_all(df.select(*columns) for df in output_tables.values())


def accept_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each uploaded file on an all-or-nothing basis and return the file ledger."""
    return intake.load_whole_files(
        read_uploads(spark, data_dir), create_work_folder(spark, "files")
    )[intake.FILE_LEDGER]


def shred_documents_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight tables with columns inferred from the messages and unpivot the populated values."""
    return unpivot_dynamic_tables(
        load_dynamic(
            read_messages(spark, data_dir), create_work_folder(spark, "dynamic")
        )
    )


def evolve_dynamic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the content-keyed dynamic tables by quarter with schema evolution and return their rows."""
    return evolve_by_quarter(
        read_messages(spark, data_dir), create_work_folder(spark, "evolve")
    )


def shred_by_table_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the site, alias and remark tables, which the declared layout does not cover."""
    return spec_rows(
        load_by_spec(
            read_messages(spark, data_dir),
            create_work_folder(spark, "spec"),
            EXTRA_SECTIONS,
        )
    )


def shred_unknown_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred messages without a declared layout and return the catalogue of inferred tables."""
    return load_unknown_layout(
        read_messages(spark, data_dir), create_work_folder(spark, "unknown")
    )[CATALOGUE]


def predict_name_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the role model and return each commercial name with its known role, if any, and predicted role."""
    examples = name_roles.name_examples(read_requests(spark, data_dir))
    model_dir = create_work_folder(spark, "roles")
    name_roles.fit(examples, model_dir)
    return name_roles.predict(examples, name_roles.load(spark, model_dir))


def unusual_message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on messages received before ``SCORE_FROM`` and score later ones for structural anomalies."""
    messages_df = read_messages(spark, data_dir)
    model_dir = create_work_folder(spark, "structure")
    in_scoring_period = col("received_at") >= SCORE_FROM
    unusual_structure.fit(messages_df.filter(~in_scoring_period), model_dir)
    return unusual_structure.score(
        messages_df.filter(in_scoring_period), unusual_structure.load(spark, model_dir)
    )
