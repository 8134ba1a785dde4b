-- The runs of years with the same best-paid person.
WITH tops AS (
    SELECT * FROM {{named_listings}} WHERE total_comp > 0
    QUALIFY row_number() OVER (PARTITION BY ein, tax_prd_yr ORDER BY total_comp DESC, person) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr)
              - row_number() OVER (PARTITION BY ein, person ORDER BY tax_prd_yr) AS run
    FROM tops
)
SELECT ein, row_number() OVER in_turn::INT AS tenure_no, person, lag(person) OVER in_turn AS predecessor,
       min(tax_prd_yr) AS first_year, max(tax_prd_yr) AS last_year, count(*)::INT AS years,
       arg_min(total_comp, tax_prd_yr) AS first_total, arg_max(total_comp, tax_prd_yr) AS last_total
FROM runs
GROUP BY ein, person, run
WINDOW in_turn AS (PARTITION BY ein ORDER BY min(tax_prd_yr))
