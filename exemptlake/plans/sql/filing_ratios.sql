-- Each filing's year, surplus, margin and share of program revenue.
SELECT id, ein, tax_prd, tax_prd_yr, surplus, margin_pct, program_rev_pct
FROM {{derived_filings}}
