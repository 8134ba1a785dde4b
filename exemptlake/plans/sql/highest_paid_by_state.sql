-- The ten best-paid rows on cohort filings in each state and year.
SELECT o.state, f.tax_prd_yr,
       row_number() OVER (PARTITION BY o.state, f.tax_prd_yr ORDER BY total_comp DESC, p.id)::INT
           AS position,
       p.id AS personnel_id, f.ein, o.name AS org_name, person_name, title, total_comp
FROM {{paid_personnel}} p
JOIN {{cohort_filings}} f ON f.id = p.filing_id
JOIN organizations o ON o.ein = f.ein
WHERE total_comp > 0 AND o.state <> ''
QUALIFY position <= 10
