"""DuckDB SQL queries for the eight policy request tables."""

from docshred.functions.common_sql import (
    trim_to_null_sql,
    compact_json,
    document_json,
    unnest_sql,
    leaf_columns,
)


def _key_sql(parent_key: str, element: str, position: str | None = None) -> str:
    position_field = f"'pos': {position}, " if position else ""
    return (
        "sha1("
        + compact_json(f"{{'parent': {parent_key}, {position_field}'elem': {element}}}")
        + ")"
    )


def keyed_table_ctes(source: str = "(SELECT DISTINCT doc FROM parsed_requests)") -> str:
    """Build one CTE per table from the documents in ``source``, plus a ``keyed_rows`` CTE with all their keys."""
    return f"""
requests AS (SELECT *, sha1({document_json("doc")}) AS request_key FROM {source} WHERE doc IS NOT NULL),
producers AS (
    SELECT *, {_key_sql("request_key", "producer", "producer_pos")} AS producer_key
    FROM {unnest_sql("requests", "doc.Producer", "producer")}
),
items AS (
    SELECT *, {_key_sql("producer_key", "producer.ItemIdInfo")} AS item_key
    FROM producers WHERE producer.ItemIdInfo IS NOT NULL
),
parties AS (
    SELECT *, {_key_sql("producer_key", "producer.GeneralPartyInfo")} AS party_key
    FROM producers WHERE producer.GeneralPartyInfo IS NOT NULL
),
names AS (
    SELECT *, {_key_sql("party_key", "name", "name_pos")} AS name_key
    FROM {unnest_sql("parties", "producer.GeneralPartyInfo.NameInfo", "name")}
),
comml_names AS (SELECT *, {_key_sql("name_key", "name.CommlName")} AS comml_key FROM names),
tax_ids AS (SELECT *, {_key_sql("name_key", "name.TaxIdentity")} AS tax_key FROM names WHERE name.TaxIdentity IS NOT NULL),
infos AS (
    SELECT *, {_key_sql("producer_key", "info", "info_pos")} AS info_key
    FROM {unnest_sql("producers", "producer.ProducerInfo", "info")}
),
keyed_rows AS (
    SELECT 'TABLE_PersAutoPolicyModRq' || suffix AS saved_name, * EXCLUDE (suffix) FROM (
        SELECT '' AS suffix, 'stored_requests' AS stored_name, request_key AS row_key, request_key FROM requests
        UNION SELECT '_Producer', 'stored_producers', producer_key, request_key FROM producers
        UNION SELECT '_Producer_ItemIdInfo', 'stored_item_ids', item_key, request_key FROM items
        UNION SELECT '_Producer_GeneralPartyInfo', 'stored_parties', party_key, request_key FROM parties
        UNION SELECT '_Producer_GeneralPartyInfo_NameInfo', 'stored_names', name_key, request_key FROM names
        UNION SELECT '_Producer_GeneralPartyInfo_NameInfo_CommlName', 'stored_comml_names', comml_key, request_key
            FROM comml_names
        UNION SELECT '_Producer_GeneralPartyInfo_NameInfo_CommlName_TaxIdentity', 'stored_tax_ids', tax_key, request_key
            FROM tax_ids
        UNION SELECT '_Producer_ProducerInfo', 'stored_contracts', info_key, request_key FROM infos
    )
)
"""


_REQUEST_FK = "request_key AS FK_PersAutoPolicyModRq"
_PRODUCER_FKS = f"{_REQUEST_FK}, producer_key AS FK_PersAutoPolicyModRq_Producer"
_PARTY_FKS = f"{_PRODUCER_FKS}, party_key AS FK_Producer_GeneralPartyInfo"
_NAME_FKS = f"{_PARTY_FKS}, name_key AS FK_GeneralPartyInfo_NameInfo"

REQUEST_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT request_key AS PK_PersAutoPolicyModRq, {trim_to_null_sql("doc.RequId")} AS RequId,
       doc.TransactionRequestDt._VALUE AS TransactionRequestDt,
       doc.TransactionRequestDt._id AS TransactionRequestDt_id,
       doc.TransactionEffectiveDt._VALUE AS TransactionEffectiveDt,
       doc.TransactionEffectiveDt._id AS TransactionEffectiveDt_id
FROM requests
"""

PRODUCER_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_REQUEST_FK}, producer_key AS PK_PersAutoPolicyModRq_Producer, producer._id AS Producer_id FROM producers
"""

ITEM_ID_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_PRODUCER_FKS}, item_key AS PK_PersAutoPolicyModRq_Producer_ItemIdInfo,
       producer.ItemIdInfo._id AS ItemIdInfo_id,
       {leaf_columns("producer.ItemIdInfo.AgencyId")}, {leaf_columns("producer.ItemIdInfo.InsurerId")}
FROM items
"""

PARTY_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_PRODUCER_FKS}, party_key AS PK_Producer_GeneralPartyInfo, producer.GeneralPartyInfo._id AS GeneralPartyInfo_id
FROM parties
"""

NAME_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_PARTY_FKS}, name._id AS NameInfo_id, name_key AS PK_GeneralPartyInfo_NameInfo FROM names
"""

COMMERCIAL_NAME_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_NAME_FKS}, comml_key AS PK_NameInfo_CommlName, name.CommlName._id AS CommlName_id,
       {leaf_columns("name.CommlName.CommercialName")}
FROM comml_names
"""

TAX_IDENTITY_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_NAME_FKS}, tax_key AS PK_NameInfo_TaxIdentity, name.TaxIdentity._id AS TaxIdentity_id,
       {leaf_columns("name.TaxIdentity.TaxIdTypeCd")}, {leaf_columns("name.TaxIdentity.TaxId")}
FROM tax_ids
"""

PRODUCER_INFO_TABLE = f"""
WITH {keyed_table_ctes()}
SELECT {_PRODUCER_FKS}, info_key AS PK_Producer_ProducerInfo, info._id AS ProducerInfo_id,
       {leaf_columns("info.ContractNumber")}, {leaf_columns("info.ProducerSubCode")}
FROM infos
"""
