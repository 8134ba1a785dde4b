-- The filings with big officer raises and a negative, falling margin.
SELECT filing_id, ein, tax_prd_yr, margin_pct, prior_yr_margin, count(*) AS big_raises,
       sum(comp_change_dollars)::BIGINT AS raise_dollars,
       first(personnel_id ORDER BY comp_change_dollars DESC, personnel_id) AS top_personnel_id
FROM {{export_personnel_csv}}
WHERE is_officer AND comp_change_pct > 20 AND margin_pct < 0 AND margin_pct < prior_yr_margin
GROUP BY ALL
