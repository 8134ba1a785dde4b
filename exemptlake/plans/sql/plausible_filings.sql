-- The large filings whose margin is unknown or within 100% of zero.
SELECT * FROM {{derived_filings}}
WHERE totrevenue >= 10000000 AND (margin_pct IS NULL OR margin_pct BETWEEN -100 AND 100)
