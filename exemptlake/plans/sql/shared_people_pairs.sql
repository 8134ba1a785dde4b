-- The pairs of EINs that list the same name in the same year.
WITH seats AS {{rare_seats}}
SELECT a.ein AS ein_a, b.ein AS ein_b, count(DISTINCT person) AS shared_names,
       min(tax_prd_yr) AS first_year, max(tax_prd_yr) AS last_year
FROM seats a JOIN seats b USING (person, tax_prd_yr)
WHERE a.ein < b.ein
GROUP BY ALL
