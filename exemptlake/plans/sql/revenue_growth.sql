-- Each EIN's yearly growth factor and its lowest revenue against the peak until then.
SELECT ein, count(*)::INT AS years, min(tax_prd_yr) AS first_year, max(tax_prd_yr) AS last_year,
       arg_min(totrevenue, tax_prd_yr) AS first_revenue, arg_max(totrevenue, tax_prd_yr) AS last_revenue,
       pow(last_revenue / first_revenue, 1 / (last_year - first_year)) AS yearly_factor,
       min(totrevenue / peak) AS lowest_peak_share
FROM (SELECT *, max(totrevenue) OVER (PARTITION BY ein ORDER BY tax_prd_yr) AS peak
      FROM {{yearly_filings}} WHERE totrevenue > 0)
GROUP BY ein
HAVING count(*) >= 2
