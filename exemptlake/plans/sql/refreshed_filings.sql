-- The filings after a forced refresh: each key's first row, overlaid with columns of its last.
-- New rows have no id here.
WITH versions AS (SELECT * FROM filings UNION ALL BY NAME SELECT * FROM {{accepted_filings}}),
firsts AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY ein, tax_prd ORDER BY fetch_id NULLS FIRST, position) = 1
),
lasts AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY ein, tax_prd ORDER BY fetch_id DESC, position DESC) = 1
)
SELECT f.* EXCLUDE (fetch_id, position) REPLACE (
           l.form_type AS form_type, l.totrevenue AS totrevenue, l.totfuncexpns AS totfuncexpns,
           l.totassetsend AS totassetsend, l.totliabend AS totliabend, l.netassetsend AS netassetsend,
           l.prgmservrev AS prgmservrev, l.noemployees AS noemployees, l.pdf_url AS pdf_url,
           l.raw_json AS raw_json, l.ingested_at AS ingested_at),
       CASE WHEN f.id IS NULL THEN 'inserted' WHEN l.id IS NULL THEN 'updated' ELSE 'kept' END AS action
FROM firsts f JOIN lasts l ON l.ein = f.ein AND l.tax_prd = f.tax_prd
