-- Each name's pay per EIN and year, for the years in which at most 20 EINs list it.
SELECT person, tax_prd_yr, ein, max(compensation) AS pay
FROM {{named_listings}}
GROUP BY person, tax_prd_yr, ein
QUALIFY count(*) OVER (PARTITION BY person, tax_prd_yr) <= 20
