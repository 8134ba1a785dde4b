-- The latest plausible filings whose analysis is missing or older than their data.
SELECT l.ein, l.filing_id, l.tax_prd_yr, l.totrevenue,
       if(count(a.id) = 0, 'missing', 'stale') AS reason,
       (SELECT max(tax_prd_yr) FROM ai_analyses WHERE ein = l.ein) AS last_analyzed_year
FROM {{latest_filings}} l
JOIN filings f ON f.id = l.filing_id
LEFT JOIN ai_analyses a ON a.filing_id = l.filing_id
GROUP BY l.ein, l.filing_id, l.tax_prd_yr, l.totrevenue, ingested_at
HAVING count(a.id) = 0 OR max(analyzed_at) < ingested_at
