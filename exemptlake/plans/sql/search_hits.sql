-- The cohort filings of each stored organization's latest cohort year.
SELECT ein, o.name AS org_name, o.city AS org_city, o.state AS org_state, ntee_code,
       tax_prd_yr AS latest_year, totrevenue, margin_pct, noemployees,
       compnsatncurrofcr AS total_officer_comp, tax_prd
FROM {{cohort_filings}} f JOIN organizations o USING (ein)
QUALIFY tax_prd_yr = max(tax_prd_yr) OVER (PARTITION BY ein)
