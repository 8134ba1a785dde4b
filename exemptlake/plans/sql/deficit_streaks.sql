-- The runs of at least two consecutive years in deficit.
WITH deficits AS (
    SELECT *, tax_prd_yr - row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr) AS streak
    FROM (SELECT *, max(tax_prd_yr) OVER (PARTITION BY ein) AS latest FROM {{yearly_filings}})
    WHERE surplus < 0
)
SELECT ein, min(tax_prd_yr) AS first_year, max(tax_prd_yr) AS last_year, count(*)::INT AS years,
       sum(-surplus)::BIGINT AS total_deficit, last_year = max(latest) AS ongoing
FROM deficits
GROUP BY ein, streak
HAVING count(*) >= 2
