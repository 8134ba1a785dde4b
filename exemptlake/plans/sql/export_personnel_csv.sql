-- Every person on a cohort filing, with strict totals, in the order of the export.
WITH people AS (
    SELECT *, compensation + related_comp + other_comp AS total,
           lag(total) OVER (PARTITION BY ein, person_name ORDER BY tax_prd_yr, title, id) AS prior
    FROM personnel
)
SELECT p.id AS personnel_id,
       row_number() OVER (ORDER BY f.ein, f.tax_prd_yr DESC, total DESC, person_name, title, p.id)
           AS line_no,
       f.ein, name AS org_name, city AS org_city, state AS org_state, ntee_code, f.filing_id,
       f.tax_prd_yr, form_type, totrevenue, totfuncexpns, surplus, margin_pct, prior_yr_margin,
       totassetsend, netassetsend, noemployees, prgmservrev, program_rev_pct,
       total_officer_comp_filing, person_name, title, hours_per_week, is_officer, is_key_employee,
       coalesce(total > 0, false) AS is_paid, compensation AS base_comp, related_comp, other_comp,
       total AS total_comp, prior AS prior_yr_total_comp, total - prior AS comp_change_dollars,
       [{{percent_of_v}} FOR v IN [[total - prior, prior]] IF v[2] > 0][1] AS comp_change_pct
FROM people p
JOIN {{filing_history}} f USING (filing_id)
JOIN organizations o ON o.ein = f.ein
WHERE totrevenue >= 10000000 AND total_officer_comp_filing >= 50000
