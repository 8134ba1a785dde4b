-- Each organization's latest roster as display texts.
WITH rosters AS (
    SELECT *, [{{money_text_of_v}} FOR v IN [base_comp, related_comp, other_comp, total_comp,
                                             prior_yr_total_comp, comp_change_dollars]] AS money,
           [if(v > 0, '+', '') || {{percent_text_of_v}} FOR v IN [comp_change_pct]][1] AS percent
    FROM {{active_rosters}}
)
SELECT personnel_id, ein, tax_prd_yr, position, coalesce(person_name, '') AS person_name,
       coalesce(title, '') AS title, coalesce(hours_per_week::VARCHAR, '—') AS hours_text,
       money[1] AS base_text, money[2] AS related_text, money[3] AS other_text,
       money[4] AS total_text, money[5] AS prior_text, money[6] AS change_text,
       coalesce(percent, '—') AS pct_text,
       CASE sign(comp_change_dollars) WHEN 1 THEN 'pos' WHEN -1 THEN 'neg' ELSE '' END AS change_class,
       if(abs(comp_change_pct) > 20, 'big', change_class) AS pct_class,
       coalesce(is_officer, false) AS is_officer
FROM rosters
