-- Revenue, deficits and margin quartiles of plausible filings by sector and year.
SELECT coalesce(left(ntee_code, 1), '') AS ntee_letter, tax_prd_yr, count(*) AS filings,
       sum(totrevenue)::BIGINT AS total_revenue, count(*) FILTER (surplus < 0) AS deficits,
       quantile_cont(margin_pct::DOUBLE, 0.25)::DECIMAL(9, 4) AS margin_p25,
       quantile_cont(margin_pct::DOUBLE, 0.50)::DECIMAL(9, 4) AS margin_p50,
       quantile_cont(margin_pct::DOUBLE, 0.75)::DECIMAL(9, 4) AS margin_p75
FROM {{plausible_filings}} JOIN organizations USING (ein)
GROUP BY ALL
