-- Each stored organization's latest plausible filing, with the analysis of that filing.
SELECT o.name, o.city, o.state, o.ntee_code, f.ein, f.id AS filing_id, f.tax_prd_yr, form_type,
       totrevenue, totfuncexpns, surplus, margin_pct, totassetsend, netassetsend, noemployees,
       prgmservrev, program_rev_pct, insights, outlook, flags
FROM {{plausible_filings}} f
JOIN organizations o ON o.ein = f.ein
LEFT JOIN ai_analyses a ON a.filing_id = f.id
QUALIFY row_number() OVER (PARTITION BY f.ein ORDER BY f.tax_prd_yr DESC, tax_prd DESC, a.id DESC) = 1
