-- The filings from 2021 on, each beside the revenue of the one before it.
SELECT ein, tax_prd, o.name, o.state, tax_prd_yr, totrevenue, totfuncexpns, surplus, margin_pct,
       lag(totrevenue) OVER (PARTITION BY ein ORDER BY tax_prd_yr, tax_prd) AS prev_yr_revenue
FROM {{derived_filings}} f JOIN organizations o USING (ein)
WHERE tax_prd_yr >= 2026 - 5
