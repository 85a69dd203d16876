"""DuckDB SQL equivalents of the views in ``stored_views``."""

from string import ascii_lowercase, ascii_uppercase

from docshred.functions.common_sql import trim_to_null_sql, document_json

CONTRACTS_WITH_REQUESTS = """
SELECT DISTINCT contract_key, request_key, contract_number, sub_code, requ_id, request_dt, effective_dt
FROM stored_contracts JOIN stored_requests USING (request_key)
"""

NAME_DETAILS = """
SELECT DISTINCT request_key, name_key, name_id, comml_key, commercial_name, tax_key, tax_type, tax_number
FROM stored_names
JOIN stored_comml_names USING (request_key, name_key)
LEFT JOIN stored_tax_ids USING (request_key, name_key)
"""

CONTRACT_ROSTER = f"""
SELECT {trim_to_null_sql("i.agency_code")} AS agency_code, coalesce({trim_to_null_sql("i.insurer_code")}, 'unknown') AS insurer_code,
       translate({trim_to_null_sql("c.contract_number")}, '{ascii_lowercase}', '{ascii_uppercase}') AS contract_number,
       count(DISTINCT c.request_key) AS requests, count(DISTINCT {trim_to_null_sql("sub_code")}) AS sub_codes,
       min(effective_dt) AS first_effective, max(effective_dt) AS last_effective
FROM stored_contracts c
JOIN stored_item_ids i USING (producer_key)
LEFT JOIN stored_requests r ON r.request_key = c.request_key
WHERE {trim_to_null_sql("i.agency_code")} IS NOT NULL AND {trim_to_null_sql("c.contract_number")} IS NOT NULL
GROUP BY 1, 2, 3
"""

REQUEST_WIDE_VIEW = f"""
WITH texts AS (SELECT DISTINCT request_key, {trim_to_null_sql("commercial_name")} AS text FROM stored_comml_names),
first_items AS (SELECT DISTINCT ON (request_key) * FROM stored_item_ids ORDER BY item_key)
SELECT request_key, requ_id, request_dt, effective_dt,
       (SELECT count(DISTINCT producer_key) FROM stored_producers t WHERE t.request_key = r.request_key) AS producers,
       (SELECT count(DISTINCT party_key) FROM stored_parties t WHERE t.request_key = r.request_key) AS parties,
       (SELECT count(DISTINCT name_key) FROM stored_names t WHERE t.request_key = r.request_key) AS names,
       (SELECT count(DISTINCT tax_key) FROM stored_tax_ids t WHERE t.request_key = r.request_key) AS tax_ids,
       (SELECT count(DISTINCT contract_key) FROM stored_contracts t WHERE t.request_key = r.request_key) AS contracts,
       {trim_to_null_sql("agency_code")} AS agency_code, {trim_to_null_sql("insurer_code")} AS insurer_code,
       (SELECT string_agg(text, ' | ' ORDER BY text) FROM texts t WHERE t.request_key = r.request_key)
           AS commercial_names
FROM (SELECT DISTINCT * FROM stored_requests) r LEFT JOIN first_items USING (request_key)
"""


def _leaf_sql(column: str) -> str:
    return f"if({column} IS NULL AND {column}_id IS NULL, NULL, {{'_VALUE': {column}, '_id': {column}_id}})"


def _min_row_per_key_sql(table: str, key: str) -> str:
    return f"(SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY ALL NULLS FIRST)"


REBUILT_DOCUMENTS = f"""
WITH comml AS (
    SELECT name_key, {{'_id': comml_id, 'CommercialName': {_leaf_sql("commercial_name")}}} AS comml_name
    FROM {_min_row_per_key_sql("stored_comml_names", "name_key")}
),
tax AS (
    SELECT name_key,
           {{'_id': identity_id, 'TaxIdTypeCd': {_leaf_sql("tax_type")}, 'TaxId': {_leaf_sql("tax_number")}}} AS tax_id
    FROM {_min_row_per_key_sql("stored_tax_ids", "name_key")}
),
names AS (
    SELECT party_key,
           list({{'_id': name_id, 'CommlName': comml_name, 'TaxIdentity': tax_id}} ORDER BY name_key) AS name_list
    FROM {_min_row_per_key_sql("stored_names", "name_key")} LEFT JOIN comml USING (name_key) LEFT JOIN tax USING (name_key)
    GROUP BY party_key
),
parties AS (
    SELECT producer_key, {{'_id': party_id, 'NameInfo': name_list}} AS party
    FROM {_min_row_per_key_sql("stored_parties", "producer_key")} LEFT JOIN names USING (party_key)
),
items AS (
    SELECT producer_key,
           {{'_id': item_id, 'AgencyId': {_leaf_sql("agency_code")}, 'InsurerId': {_leaf_sql("insurer_code")}}} AS item
    FROM {_min_row_per_key_sql("stored_item_ids", "producer_key")}
),
infos AS (
    SELECT producer_key, list(
        {{'_id': info_id, 'ContractNumber': {_leaf_sql("contract_number")}, 'ProducerSubCode': {_leaf_sql("sub_code")}}}
        ORDER BY contract_key
    ) AS info_list
    FROM {_min_row_per_key_sql("stored_contracts", "contract_key")} GROUP BY producer_key
),
producers AS (
    SELECT request_key, list(
        {{'_id': producer_id, 'ItemIdInfo': item, 'GeneralPartyInfo': party, 'ProducerInfo': info_list}}
        ORDER BY producer_key
    ) AS producer_list
    FROM {_min_row_per_key_sql("stored_producers", "producer_key")}
    LEFT JOIN items USING (producer_key) LEFT JOIN parties USING (producer_key) LEFT JOIN infos USING (producer_key)
    GROUP BY request_key
),
docs AS (
    SELECT request_key, {{
        'RequId': requ_id, 'TransactionRequestDt': {_leaf_sql("request_dt")},
        'TransactionEffectiveDt': {_leaf_sql("effective_dt")}, 'Producer': producer_list
    }} AS doc
    FROM {_min_row_per_key_sql("stored_requests", "request_key")} LEFT JOIN producers USING (request_key)
)
SELECT request_key, {document_json("doc")} AS doc_json FROM docs
"""
