-- Every listed person's total pay, its change, and their place on the roster.
SELECT *, total_comp - prior_yr_total_comp AS comp_change_dollars,
       [{{percent_of_v}} FOR v IN [[comp_change_dollars, prior_yr_total_comp]] IF v[2] > 0][1]
           AS comp_change_pct
FROM (
    SELECT id AS personnel_id, ein, tax_prd_yr,
           row_number() OVER (PARTITION BY ein, tax_prd_yr
                              ORDER BY total_comp DESC, person_name, title, id)::INT AS position,
           person_name, title, hours_per_week, is_officer, is_key_employee,
           compensation AS base_comp, related_comp, other_comp, total_comp,
           lag(total_comp) OVER (PARTITION BY ein, person_name ORDER BY tax_prd_yr, title, id)
               AS prior_yr_total_comp
    FROM {{paid_personnel}}
)
