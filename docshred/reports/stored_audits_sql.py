"""DuckDB SQL equivalents of the audits in ``stored_audits``."""

from docshred.functions.common_sql import trim_sql
from docshred.plans.stored import STORED_TABLES, StoredTable


def _key_integrity_sql(table: StoredTable) -> str:
    fk_checks = ["false"] + [
        f"{ancestor.key} NOT IN (SELECT {ancestor.key} FROM {ancestor.name})"
        for ancestor in table.ancestors
    ]
    duplicates_clause = f"GROUP BY {table.key} HAVING count(*) > 1"
    return f"""
SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT {table.key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT 1 FROM {table.name} {duplicates_clause})) AS repeated_keys,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {table.name}) {duplicates_clause})) AS conflicting_keys,
       count(*) FILTER ({fk_checks[-1]}) AS orphan_rows, count(*) FILTER ({" OR ".join(fk_checks)}) AS dangling_rows
FROM {table.name}
"""


def _rederived_keys_sql(table: StoredTable) -> str:
    path = [table, *reversed(table.ancestors)]
    joins = [
        f"LEFT JOIN {parent.name} ON {parent.name}.{parent.key} = {child.name}.{parent.key}"
        for child, parent in zip(path, path[1:])
    ]
    keys_match = " AND ".join(
        f"{table.name}.{ancestor.key} = {ancestor.name}.{ancestor.key}"
        for ancestor in table.ancestors
    )
    return f"""
SELECT '{table.name}' AS table_name, {table.name}.{table.key} AS row_key, stored_requests.request_key,
       if(stored_requests.request_key IS NULL, NULL, stored_producers.producer_key) AS producer_key,
       CASE WHEN stored_requests.request_key IS NULL THEN 'broken'
            WHEN {keys_match} THEN 'ok' ELSE 'corrected' END AS status
FROM {table.name} {" ".join(joins)}
"""


def _column_profile_sql(table: StoredTable, column: str) -> str:
    return f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count(v) AS null_count,
       count(*) FILTER ({trim_sql("v")} = '') AS blank_count,
       count(*) FILTER ({trim_sql("v")} NOT IN ('', v)) AS padded_count,
       count(DISTINCT v) AS distinct_count, max(length(v))::INTEGER AS max_length
FROM (SELECT {column}::VARCHAR AS v FROM (SELECT DISTINCT * FROM {table.name}))
"""


KEY_INTEGRITY = "UNION ALL".join(_key_integrity_sql(table) for table in STORED_TABLES)

REDERIVED_ANCESTOR_KEYS = "UNION".join(
    _rederived_keys_sql(table) for table in STORED_TABLES if len(table.ancestors) > 1
)

COLUMN_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, column)
    for table in STORED_TABLES
    for column in table.values
)
