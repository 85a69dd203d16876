"""DuckDB SQL equivalents of the reports in ``quality``."""

from docshred.functions.common_sql import (
    UNNESTED_REQUESTS,
    trim_to_null_sql,
    unnest_sql,
)

VALIDATE_REQUESTS = f"""
WITH {UNNESTED_REQUESTS},
docs AS (SELECT * FROM parsed_requests WHERE doc IS NOT NULL),
breaches (request_no, rule) AS (
    SELECT request_no, 'no_doc' FROM parsed_requests WHERE doc IS NULL
    UNION ALL SELECT request_no, 'no_requ_id' FROM docs WHERE {trim_to_null_sql("doc.RequId")} IS NULL
    UNION ALL SELECT request_no, 'no_request_date' FROM docs WHERE doc.TransactionRequestDt._VALUE IS NULL
    UNION ALL SELECT request_no, 'no_effective_date' FROM docs WHERE doc.TransactionEffectiveDt._VALUE IS NULL
    UNION ALL SELECT request_no, 'no_producer' FROM docs ANTI JOIN producers USING (request_no)
    UNION ALL SELECT request_no, 'no_item_ids' FROM producers WHERE producer.ItemIdInfo IS NULL
    UNION ALL SELECT request_no, 'no_agency' FROM producers
        WHERE producer.ItemIdInfo IS NOT NULL AND {trim_to_null_sql("producer.ItemIdInfo.AgencyId._VALUE")} IS NULL
    UNION ALL SELECT request_no, 'no_party' FROM producers WHERE producer.GeneralPartyInfo IS NULL
    UNION ALL SELECT request_no, 'no_name_id' FROM names WHERE {trim_to_null_sql("name._id")} IS NULL
    UNION ALL SELECT request_no, 'no_name_text' FROM names WHERE {trim_to_null_sql("name.CommlName.CommercialName._VALUE")} IS NULL
    UNION ALL SELECT request_no, 'no_tax_number' FROM names
        WHERE name.TaxIdentity IS NOT NULL AND {trim_to_null_sql("name.TaxIdentity.TaxId._VALUE")} IS NULL
)
SELECT request_no, rule, count(*) AS violations FROM breaches GROUP BY ALL
"""


def _ids(source: str, *paths: str) -> str:
    return " UNION ALL ".join(
        f"SELECT request_no, {path}._id, '{path.rpartition('.')[2]}', NULL FROM {source}"
        for path in paths
    )


REPEATED_ELEMENT_IDS = f"""
WITH {UNNESTED_REQUESTS},
ids (request_no, element_id, tag, in_list) AS (
    SELECT request_no, producer._id, 'Producer', 'producers' FROM producers
    UNION ALL SELECT request_no, name._id, 'NameInfo', 'names ' || producer_pos FROM names
    UNION ALL SELECT request_no, info._id, 'ProducerInfo', 'infos ' || producer_pos FROM infos
    UNION ALL {_ids("parsed_requests", "doc.TransactionRequestDt", "doc.TransactionEffectiveDt")}
    UNION ALL {_ids("producers", "producer.ItemIdInfo.AgencyId", "producer.ItemIdInfo.InsurerId")}
    UNION ALL {_ids("producers", "producer.ItemIdInfo", "producer.GeneralPartyInfo")}
    UNION ALL {_ids("names", "name.CommlName", "name.CommlName.CommercialName")}
    UNION ALL {_ids("names", "name.TaxIdentity", "name.TaxIdentity.TaxIdTypeCd", "name.TaxIdentity.TaxId")}
    UNION ALL {_ids("infos", "info.ContractNumber", "info.ProducerSubCode")}
)
SELECT request_no, element_id, count(*) AS uses, string_agg(DISTINCT tag, ',' ORDER BY tag) AS tags,
       count(in_list) > count(DISTINCT in_list) AS among_siblings
FROM ids WHERE element_id <> '' GROUP BY ALL HAVING count(*) > 1
"""

LEADING_ZERO_DAMAGE = f"""
WITH {UNNESTED_REQUESTS},
written (field, text) AS (
    SELECT 'AgencyId', producer.ItemIdInfo.AgencyId._VALUE FROM producers
    UNION ALL SELECT 'InsurerId', producer.ItemIdInfo.InsurerId._VALUE FROM producers
    UNION ALL SELECT 'ContractNumber', info.ContractNumber._VALUE FROM infos
    UNION ALL SELECT 'ProducerSubCode', info.ProducerSubCode._VALUE FROM infos
    UNION ALL SELECT 'TaxId', name.TaxIdentity.TaxId._VALUE FROM names
),
codes AS (
    SELECT field, {trim_to_null_sql("text")} AS code, coalesce(nullif(ltrim(code, '0'), ''), '0') AS as_number
    FROM written WHERE regexp_full_match(code, '[0-9]+')
)
SELECT field, as_number, count(*) AS occurrences, count(*) FILTER (code <> as_number) AS altered,
       count(DISTINCT code) AS spellings, arg_max(code, length(code)) AS longest_spelling
FROM codes GROUP BY ALL HAVING altered > 0
"""

FANOUT_PROFILE = f"""
WITH docs AS (SELECT DISTINCT doc FROM parsed_requests WHERE doc IS NOT NULL),
producers AS {unnest_sql("docs", "doc.Producer", "producer")},
names AS {unnest_sql("producers", "producer.GeneralPartyInfo.NameInfo", "name")},
counts (child_tag, found) AS (
    SELECT 'Producer', list_count(doc.Producer) FROM docs
    UNION ALL SELECT 'ItemIdInfo', list_count([producer.ItemIdInfo]) FROM producers
    UNION ALL SELECT 'GeneralPartyInfo', list_count([producer.GeneralPartyInfo]) FROM producers
    UNION ALL SELECT 'ProducerInfo', list_count(producer.ProducerInfo) FROM producers
    UNION ALL SELECT 'NameInfo', list_count(producer.GeneralPartyInfo.NameInfo) FROM producers
        WHERE producer.GeneralPartyInfo IS NOT NULL
    UNION ALL SELECT 'CommlName', list_count([name.CommlName]) FROM names
    UNION ALL SELECT 'TaxIdentity', list_count([name.TaxIdentity]) FROM names
)
SELECT child_tag, coalesce(found, 0)::INTEGER AS children, count(*) AS parents,
       sum(coalesce(found, 0))::BIGINT AS child_rows
FROM counts GROUP BY ALL
"""
