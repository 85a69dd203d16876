"""DuckDB SQL equivalents of the reports from the append, reload, upsert, repair, purge, export and migrate jobs."""

from docshred.functions.common_sql import trim_to_null_sql
from docshred.operators.shred_sql import keyed_table_ctes
from docshred.plans.policy import POLICY
from docshred.plans.stored import STORED_TABLES, StoredTable
from docshred.reports.stored_views_sql import REBUILT_DOCUMENTS

_SAVED_NAMES = [table.name for table in POLICY.tables]

QUARTERLY_APPEND_COUNTS = f"""
WITH arrivals AS (
    SELECT date_trunc('quarter', make_timestamp(epoch_us(received_at)))::DATE AS quarter, doc FROM parsed_requests
),
{keyed_table_ctes("(SELECT DISTINCT * FROM arrivals)")},
offers AS (
    SELECT quarter, saved_name, quarter = min(quarter) OVER (PARTITION BY saved_name, row_key) AS is_new
    FROM requests JOIN keyed_rows USING (request_key)
)
SELECT quarter AS batch_start, saved_name AS table_name, count(is_new) AS offered, count(*) FILTER (is_new) AS inserted,
       (sum(count(*) FILTER (is_new)) OVER (PARTITION BY saved_name ORDER BY quarter))::BIGINT AS total_rows
FROM (SELECT DISTINCT quarter, unnest({_SAVED_NAMES}) AS saved_name FROM arrivals)
LEFT JOIN offers USING (quarter, saved_name)
GROUP BY quarter, saved_name
"""

RELOADED_MONTHS = f"""
WITH arrivals AS (
    SELECT doc, min(received_at) < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS early FROM parsed_requests GROUP BY doc
),
{keyed_table_ctes("arrivals")},
dated AS (
    SELECT coalesce(strftime(doc.TransactionRequestDt._VALUE, '%Y-%m'), 'unknown') AS request_month, saved_name, early
    FROM requests JOIN keyed_rows USING (request_key)
),
months AS (SELECT request_month, NOT bool_and(early) AS touched FROM dated GROUP BY ALL)
SELECT saved_name AS table_name, request_month,
       count(*) FILTER (early) AS rows_before, count(early) AS rows_after, touched
FROM (SELECT *, unnest({_SAVED_NAMES}) AS saved_name FROM months) LEFT JOIN dated USING (request_month, saved_name)
GROUP BY ALL
"""

_STORED_KEYS = " UNION ".join(
    f"SELECT '{table.name}' AS table_name, {table.key} AS row_key, request_key FROM {table.name}"
    for table in STORED_TABLES
)

UPSERTED_ROWS = f"""
WITH latest AS (
    SELECT {trim_to_null_sql("doc.RequId")} AS id, doc FROM parsed_requests WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_no DESC) = 1
),
{keyed_table_ctes("latest")},
outdated AS (SELECT request_key, id FROM stored_requests JOIN latest ON id = {trim_to_null_sql("requ_id")})
SELECT *, 'kept' AS origin FROM ({_STORED_KEYS}) ANTI JOIN outdated USING (request_key)
UNION
SELECT stored_name, row_key, request_key, if(id IN (SELECT id FROM outdated), 'replaced', 'new')
FROM requests JOIN keyed_rows USING (request_key)
"""


def _repair_steps(table: StoredTable) -> str:
    dedup_cte = f"single_{table.name} AS (SELECT DISTINCT ON ({table.key}) * FROM {table.name} ORDER BY ALL NULLS FIRST)"
    if table.parent is None:
        return f"{dedup_cte}, kept_{table.name} AS (SELECT {table.key}, false AS corrected FROM single_{table.name})"
    inherited_keys = ", ".join(f"parent.{key}" for key in table.ancestor_keys)
    has_key_mismatch = " OR ".join(
        f"own.{key} <> parent.{key}" for key in table.ancestor_keys
    )
    return f"""{dedup_cte}, kept_{table.name} AS (
    SELECT own.{table.key}, {inherited_keys}, {has_key_mismatch} AS corrected
    FROM single_{table.name} own JOIN kept_{table.parent.name} parent USING ({table.parent.key})
)"""


def _repair_counts(table: StoredTable) -> str:
    rows_in, dedup_count = (
        f"(SELECT count(*) FROM {prefix}{table.name})" for prefix in ("", "single_")
    )
    return f"""
SELECT '{table.name}' AS table_name, {rows_in} AS rows_in, {rows_in} - {dedup_count} AS surplus,
       {dedup_count} - count(*) AS unreachable, count(*) FILTER (kept.corrected) AS corrected, count(*) AS rows_out
FROM kept_{table.name} kept
"""


REPAIR_COUNTS = f"""
WITH {", ".join(map(_repair_steps, STORED_TABLES))}
{"UNION ALL".join(map(_repair_counts, STORED_TABLES))}
"""


def _purge_step(table: StoredTable) -> str:
    is_expired = (
        "coalesce(coalesce(effective_dt, request_dt) < DATE '2024-01-01', false)"
    )
    if table.parent:
        ancestors = (table.ancestors[0], table.parent)
        is_expired = " OR ".join(
            f"{ancestor.key} IN (SELECT {ancestor.key} FROM marked_{ancestor.name} up WHERE up.gone)"
            for ancestor in ancestors
        )
    return f"marked_{table.name} AS (SELECT *, {is_expired} AS gone FROM {table.name})"


def _purge_counts(table: StoredTable) -> str:
    return f"""
SELECT '{table.name}' AS table_name, count(*) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(*) FILTER (NOT gone) AS rows_after, count(DISTINCT {table.key}) FILTER (NOT gone) AS keys_after
FROM marked_{table.name}
"""


PURGE_COUNTS = f"""
WITH {", ".join(map(_purge_step, STORED_TABLES))}
{"UNION ALL".join(map(_purge_counts, STORED_TABLES))}
"""


def _export_files(table: StoredTable) -> str:
    return f"""
SELECT coalesce(month, 'unknown') || '/{table.name}.snappy.parquet' AS file_path, count(*) AS row_count,
       min({table.key}) AS min_key, max({table.key}) AS max_key
FROM (SELECT DISTINCT * FROM {table.name})
LEFT JOIN (SELECT DISTINCT request_key, strftime(request_dt, '%Y-%m') AS month FROM stored_requests) USING (request_key)
GROUP BY ALL
"""


EXPORTED_FILES = "UNION ALL".join(map(_export_files, STORED_TABLES))

MIGRATED_REQUEST_KEYS = f"SELECT request_key AS old_key, sha1(doc_json) AS new_key FROM ({REBUILT_DOCUMENTS})"
