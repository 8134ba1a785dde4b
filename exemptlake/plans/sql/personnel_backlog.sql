-- The cohort years of stored organizations without personnel, and the requests that met them.
WITH years AS (
    SELECT ein, tax_prd_yr, max(totrevenue) AS totrevenue
    FROM {{cohort_filings}} SEMI JOIN organizations USING (ein) ANTI JOIN personnel USING (ein, tax_prd_yr)
    GROUP BY ALL
),
firsts AS (SELECT ein, tax_prd_yr, min(id) AS filing_id FROM {{derived_filings}} GROUP BY ALL),
asked AS (SELECT ein, active_year AS tax_prd_yr, count(*) AS n FROM {{answer_profile_requests}} GROUP BY ALL)
SELECT years.ein, years.tax_prd_yr, filing_id, totrevenue, coalesce(n, 0) AS requests
FROM years JOIN firsts USING (ein, tax_prd_yr) LEFT JOIN asked USING (ein, tax_prd_yr)
