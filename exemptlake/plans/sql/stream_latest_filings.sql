-- The snapshot of each stored organization's latest plausible filing.
SELECT ein, name, state, filing_id, tax_prd_yr, totrevenue, margin_pct FROM {{latest_filings}}
