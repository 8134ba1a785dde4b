-- The 20 best-paid people of each organization and year.
SELECT ein, tax_prd_yr,
       row_number() OVER (roster ORDER BY total_comp DESC, person_name, title, id)::INT AS position,
       id AS personnel_id, person_name, title, total_comp, count(*) OVER roster AS paid_people
FROM {{paid_personnel}}
WHERE ein IS NOT NULL AND tax_prd_yr IS NOT NULL AND total_comp > 0
WINDOW roster AS (PARTITION BY ein, tax_prd_yr)
QUALIFY position <= 20
