"""DuckDB SQL equivalents of the extracts and history reports in ``requests``."""

from docshred.functions.common_sql import (
    UNNESTED_REQUESTS,
    trim_to_null_sql,
    compact_json,
    leaf_columns,
)

FLAT_NAME_EXTRACT = f"""
WITH {UNNESTED_REQUESTS}
SELECT request_no, producer_pos, name_pos, {trim_to_null_sql("doc.RequId")} AS RequId,
       doc.TransactionRequestDt._VALUE AS TransactionRequestDt,
       doc.TransactionRequestDt._id AS TransactionRequestDt_id,
       doc.TransactionEffectiveDt._VALUE AS TransactionEffectiveDt,
       doc.TransactionEffectiveDt._id AS TransactionEffectiveDt_id,
       producer._id AS Producer_id, producer.ItemIdInfo._id AS ItemIdInfo_id,
       {leaf_columns("producer.ItemIdInfo.AgencyId")}, {leaf_columns("producer.ItemIdInfo.InsurerId")},
       producer.GeneralPartyInfo._id AS GeneralPartyInfo_id, name._id AS NameInfo_id,
       name.CommlName._id AS CommlName_id, {leaf_columns("name.CommlName.CommercialName")},
       name.TaxIdentity._id AS TaxIdentity_id,
       {leaf_columns("name.TaxIdentity.TaxIdTypeCd")}, {leaf_columns("name.TaxIdentity.TaxId")}
FROM names
"""

FIRST_TAX_IDENTITY_PER_ID = f"""
WITH {UNNESTED_REQUESTS}
SELECT request_no, producer_pos, name_pos, name._id AS name_id,
       {trim_to_null_sql("name.TaxIdentity.TaxIdTypeCd._VALUE")} AS tax_type,
       {trim_to_null_sql("name.TaxIdentity.TaxId._VALUE")} AS tax_number,
       (count(*) OVER (PARTITION BY request_no, name._id) - 1)::INTEGER AS dropped
FROM names
WHERE name.TaxIdentity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_no, name._id ORDER BY producer_pos, name_pos) = 1
"""

NAMES_WITH_SIBLINGS = f"""
WITH {UNNESTED_REQUESTS},
flat AS (
    SELECT request_no, producer_pos, name_pos, name._id AS id, {trim_to_null_sql("name.TaxIdentity.TaxId._VALUE")} AS tax
    FROM names
)
SELECT request_no, producer_pos, own.name_pos, own.id AS name_id, count(*)::INTEGER AS sibling_count,
       string_agg(coalesce(other.id, ''), ',' ORDER BY other.name_pos) AS sibling_ids,
       string_agg(coalesce(other.tax, ''), ',' ORDER BY other.name_pos) AS sibling_tax_numbers,
       (count(*) FILTER (other.id = own.id))::INTEGER AS same_id_count
FROM flat own JOIN flat other USING (request_no, producer_pos)
GROUP BY ALL
"""

NAME_CONTRACT_PAIRS = f"""
WITH {UNNESTED_REQUESTS}
SELECT request_no, producer_pos, name_pos, info_pos,
       {trim_to_null_sql("name.CommlName.CommercialName._VALUE")} AS commercial_name,
       {trim_to_null_sql("info.ContractNumber._VALUE")} AS contract_number,
       {trim_to_null_sql("info.ProducerSubCode._VALUE")} AS sub_code
FROM names JOIN infos USING (request_no, producer_pos)
"""

DISTINCT_PRODUCERS = f"""
WITH {UNNESTED_REQUESTS}
SELECT sha1({compact_json("producer")}) AS content_key, {trim_to_null_sql("producer.ItemIdInfo.AgencyId._VALUE")} AS agency_code,
       count(*) AS uses, count(DISTINCT request_no) AS requests,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM producers
GROUP BY ALL
"""

REVISION_DIFF = f"""
WITH {UNNESTED_REQUESTS},
steps AS (
    SELECT request_no, {trim_to_null_sql("doc.RequId")} AS requ_id,
           lag(request_no) OVER (PARTITION BY requ_id ORDER BY received_at, request_no) AS previous_request_no
    FROM parsed_requests WHERE requ_id IS NOT NULL QUALIFY previous_request_no IS NOT NULL
),
at_producer AS (SELECT *, format('Producer[{{}}]/ItemIdInfo/', producer_pos) AS path FROM producers),
at_name AS (
    SELECT *, format('Producer[{{}}]/GeneralPartyInfo/NameInfo[{{}}]/', producer_pos, name_pos) AS path FROM names
),
at_info AS (SELECT *, format('Producer[{{}}]/ProducerInfo[{{}}]/', producer_pos, info_pos) AS path FROM infos),
written (version_no, leaf_path, text) AS (
    SELECT request_no, 'TransactionRequestDt', doc.TransactionRequestDt._VALUE::VARCHAR FROM parsed_requests
    UNION ALL SELECT request_no, 'TransactionEffectiveDt', doc.TransactionEffectiveDt._VALUE::VARCHAR
        FROM parsed_requests
    UNION ALL SELECT request_no, path || 'AgencyId', producer.ItemIdInfo.AgencyId._VALUE FROM at_producer
    UNION ALL SELECT request_no, path || 'InsurerId', producer.ItemIdInfo.InsurerId._VALUE FROM at_producer
    UNION ALL SELECT request_no, path || 'CommlName/CommercialName', name.CommlName.CommercialName._VALUE FROM at_name
    UNION ALL SELECT request_no, path || 'TaxIdentity/TaxIdTypeCd', name.TaxIdentity.TaxIdTypeCd._VALUE FROM at_name
    UNION ALL SELECT request_no, path || 'TaxIdentity/TaxId', name.TaxIdentity.TaxId._VALUE FROM at_name
    UNION ALL SELECT request_no, path || 'ContractNumber', info.ContractNumber._VALUE FROM at_info
    UNION ALL SELECT request_no, path || 'ProducerSubCode', info.ProducerSubCode._VALUE FROM at_info
),
earlier AS (
    SELECT steps.*, leaf_path, {trim_to_null_sql("text")} AS old_value FROM steps JOIN written ON version_no = previous_request_no
),
later AS (SELECT steps.*, leaf_path, {trim_to_null_sql("text")} AS new_value FROM steps JOIN written ON version_no = request_no)
SELECT request_no, leaf_path, requ_id, previous_request_no,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (request_no, requ_id, previous_request_no, leaf_path)
WHERE old_value IS DISTINCT FROM new_value
"""
