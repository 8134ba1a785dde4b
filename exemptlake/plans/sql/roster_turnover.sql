-- Each roster, as a set of names, against the same EIN's previous one.
WITH rosters AS (
    SELECT ein, tax_prd_yr, list(DISTINCT person) AS names FROM {{named_listings}} GROUP BY ALL
),
pairs AS (
    SELECT *, lag(tax_prd_yr) OVER by_year AS prior_year, lag(names) OVER by_year AS prior_names
    FROM rosters
    WINDOW by_year AS (PARTITION BY ein ORDER BY tax_prd_yr)
)
SELECT ein, tax_prd_yr, prior_year, len(names) AS people,
       len(list_intersect(names, prior_names)) AS stayed, people - stayed AS joined,
       len(prior_names) - stayed AS departed
FROM pairs
WHERE prior_year IS NOT NULL
