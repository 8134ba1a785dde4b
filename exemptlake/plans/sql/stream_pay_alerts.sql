-- The listings whose pay changed by over 20%.
SELECT personnel_id, ein, tax_prd_yr, person_name, total_comp, prior_yr_total_comp, comp_change_pct,
       if(comp_change_pct > 0, 'pos', 'neg') AS direction
FROM {{personnel_changes}}
WHERE abs(comp_change_pct) > 20
