-- Four display figures of each organization's latest filing, and the size of that year's roster.
SELECT ein, tax_prd_yr AS active_year,
       [{{money_text_of_v}} FOR v IN [totrevenue]][1] AS revenue_text,
       coalesce([{{percent_text_of_v}} FOR v IN [margin_pct]][1], '—') AS margin_text,
       coalesce(format('{:,}', noemployees), '—') AS employees_text,
       [{{money_text_of_v}} FOR v IN [total_officer_comp_filing]][1] AS officer_comp_text,
       (SELECT count(*) FROM personnel p WHERE p.ein = f.ein AND p.tax_prd_yr = f.tax_prd_yr) AS people
FROM {{active_filings}} f
