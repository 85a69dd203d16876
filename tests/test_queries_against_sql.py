"""Check that each query with a SQL equivalent returns the same columns and rows as DuckDB."""

import pytest

from docshred import queries
from docshred.jobs import outcomes_sql
from docshred.operators import shred_sql
from docshred.reports import (
    agencies_sql,
    quality_sql,
    requests_sql,
    stored_audits_sql,
    stored_views_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.request_table: shred_sql.REQUEST_TABLE,
    queries.producer_table: shred_sql.PRODUCER_TABLE,
    queries.item_id_table: shred_sql.ITEM_ID_TABLE,
    queries.party_table: shred_sql.PARTY_TABLE,
    queries.name_table: shred_sql.NAME_TABLE,
    queries.commercial_name_table: shred_sql.COMMERCIAL_NAME_TABLE,
    queries.tax_identity_table: shred_sql.TAX_IDENTITY_TABLE,
    queries.producer_info_table: shred_sql.PRODUCER_INFO_TABLE,
    queries.flat_name_extract: requests_sql.FLAT_NAME_EXTRACT,
    queries.first_tax_identity_per_id: requests_sql.FIRST_TAX_IDENTITY_PER_ID,
    queries.names_with_siblings: requests_sql.NAMES_WITH_SIBLINGS,
    queries.name_contract_pairs: requests_sql.NAME_CONTRACT_PAIRS,
    queries.distinct_producers: requests_sql.DISTINCT_PRODUCERS,
    queries.revision_diff: requests_sql.REVISION_DIFF,
    queries.validate_requests: quality_sql.VALIDATE_REQUESTS,
    queries.repeated_element_ids: quality_sql.REPEATED_ELEMENT_IDS,
    queries.leading_zero_damage: quality_sql.LEADING_ZERO_DAMAGE,
    queries.fanout_profile: quality_sql.FANOUT_PROFILE,
    queries.agency_name_history: agencies_sql.AGENCY_NAME_HISTORY,
    queries.request_volume_rollup: agencies_sql.REQUEST_VOLUME_ROLLUP,
    queries.agency_groups: agencies_sql.AGENCY_GROUPS,
    queries.attach_request_to_contracts: stored_views_sql.CONTRACTS_WITH_REQUESTS,
    queries.join_name_details: stored_views_sql.NAME_DETAILS,
    queries.contract_roster: stored_views_sql.CONTRACT_ROSTER,
    queries.request_wide_view: stored_views_sql.REQUEST_WIDE_VIEW,
    queries.rebuild_documents: stored_views_sql.REBUILT_DOCUMENTS,
    queries.key_integrity_audit: stored_audits_sql.KEY_INTEGRITY,
    queries.rederive_ancestor_keys: stored_audits_sql.REDERIVED_ANCESTOR_KEYS,
    queries.column_profile: stored_audits_sql.COLUMN_PROFILE,
    queries.append_new_requests: outcomes_sql.QUARTERLY_APPEND_COUNTS,
    queries.reload_late_months: outcomes_sql.RELOADED_MONTHS,
    queries.upsert_revised_requests: outcomes_sql.UPSERTED_ROWS,
    queries.repair_stored_tables: outcomes_sql.REPAIR_COUNTS,
    queries.purge_expired_requests: outcomes_sql.PURGE_COUNTS,
    queries.export_monthly_files: outcomes_sql.EXPORTED_FILES,
    queries.migrate_stored_tables: outcomes_sql.MIGRATED_REQUEST_KEYS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, in_every_folder, query):
    def check(data_dir):
        result = query(spark, data_dir)
        expected = run_sql(data_dir, SQL_BY_QUERY[query])
        assert result.columns == expected.column_names
        assert_same_rows(result, expected)

    in_every_folder(check)
