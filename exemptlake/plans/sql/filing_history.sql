-- Every filing, newest first within its EIN, beside figures of the one before it.
SELECT ein, tax_prd,
       row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr DESC, tax_prd DESC)::INT AS position,
       id AS filing_id, tax_prd_yr, form_type, totrevenue, totfuncexpns, surplus, margin_pct,
       totassetsend, netassetsend, noemployees, prgmservrev, program_rev_pct,
       compnsatncurrofcr AS total_officer_comp_filing,
       lag(totrevenue) OVER oldest_first AS prev_yr_revenue,
       lag(margin_pct) OVER oldest_first AS prior_yr_margin
FROM {{derived_filings}}
WINDOW oldest_first AS (PARTITION BY ein ORDER BY tax_prd_yr, tax_prd)
