"""DuckDB SQL equivalents of the ``agencies`` reports."""

from docshred.functions.common_sql import (
    UNNESTED_REQUESTS,
    trim_to_null_sql,
    unnest_sql,
)

_AGENCY = trim_to_null_sql("producer.ItemIdInfo.AgencyId._VALUE")

AGENCY_NAME_HISTORY = f"""
WITH {UNNESTED_REQUESTS},
written AS (SELECT *, name.CommlName.CommercialName._VALUE AS text, strpos(text, ':') AS colon FROM names),
daily AS (
    SELECT {_AGENCY} AS agency_code, {trim_to_null_sql("left(text, colon - 1)")} AS name_role,
           doc.TransactionRequestDt._VALUE AS day, {trim_to_null_sql("substr(text, colon + 1)")} AS held
    FROM written
    WHERE colon > 0 AND agency_code IS NOT NULL AND name_role IS NOT NULL AND day IS NOT NULL AND held IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY agency_code, name_role, day
        ORDER BY received_at DESC, request_no DESC, producer_pos DESC, name_pos DESC
    )
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY agency_code, name_role ORDER BY day)
            - row_number() OVER (PARTITION BY agency_code, name_role, held ORDER BY day) AS island
    FROM daily
)
SELECT agency_code, name_role, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY agency_code, name_role ORDER BY min(day)) AS valid_to,
       held AS name, count(*) AS days_seen
FROM islands GROUP BY agency_code, name_role, held, island
"""

REQUEST_VOLUME_ROLLUP = f"""
WITH docs AS (
    SELECT doc, row_number() OVER () AS doc_no FROM (SELECT DISTINCT doc FROM parsed_requests WHERE doc IS NOT NULL)
),
members AS (
    SELECT doc_no, doc.TransactionEffectiveDt._VALUE - doc.TransactionRequestDt._VALUE AS lead_days,
           coalesce({trim_to_null_sql("producer.ItemIdInfo.InsurerId._VALUE")}, 'unknown') AS insurer,
           coalesce({_AGENCY}, 'unknown') AS agency,
           coalesce(strftime(doc.TransactionRequestDt._VALUE, '%Y-%m'), 'unknown') AS month,
           unnest([0, 1, 2, 3]) AS detail
    FROM {unnest_sql("docs", "doc.Producer", "producer")}
),
memberships AS (
    SELECT DISTINCT doc_no, lead_days, detail, if(detail >= 1, insurer, 'all') AS insurer_code,
           if(detail >= 2, agency, 'all') AS agency_code, if(detail = 3, month, 'all') AS request_month
    FROM members
)
SELECT detail, insurer_code, agency_code, request_month, count(*) AS requests,
       count(*) FILTER (lead_days < 0) AS backdated, median(lead_days::DOUBLE) AS median_lead_days
FROM memberships GROUP BY ALL
"""

AGENCY_GROUPS = f"""
WITH RECURSIVE {UNNESTED_REQUESTS},
agencies AS (SELECT DISTINCT {_AGENCY} AS agency_code FROM producers WHERE agency_code IS NOT NULL),
holdings AS (
    SELECT DISTINCT {_AGENCY} AS agency_code, regexp_replace(name.TaxIdentity.TaxId._VALUE, '[^0-9]', '', 'g') AS number
    FROM names WHERE agency_code IS NOT NULL AND trim(number, '0') <> ''
),
reach (agency_code, other) AS (
    SELECT agency_code, agency_code FROM agencies
    UNION
    SELECT reach.agency_code, far.agency_code
    FROM reach JOIN holdings near ON near.agency_code = reach.other JOIN holdings far USING (number)
)
SELECT agency_code, min(other) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM holdings WHERE holdings.agency_code = reach.agency_code) AS tax_numbers
FROM reach GROUP BY agency_code
"""
