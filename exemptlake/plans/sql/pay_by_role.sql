-- Positive total pay on cohort filings by year, size band and the role that the title names.
WITH roles(priority, role, words) AS (
    VALUES (1, 'former', 'former|past|emeritus|thru|through|until'),
           (2, 'other', '(assistant|asst|secretary|advisor) to|(exec(utive)?|administrative) (assistant|asst)'),
           (3, 'department_head', '(deputy|associate|assoc|assistant|asst) (exec(utive)? )?dir(ector)?'),
           (4, 'chief_executive', 'ceo|chief exec(utive)?|exec(utive)? dir(ector)?'),
           (5, 'board', 'committee|dir(ector)? of (the )?board'),
           (6, 'finance', 'cfo|chief financial|finance|controller|comptroller'),
           (7, 'operations', 'coo|chief operating|operations|administrator'),
           (8, 'medical_lead', 'cmo|cno|chief medical|chief nursing|med(ical)? dir(ector)?'),
           (9, 'vice_president', '[aes]?vp|vice ?pres(ident)?'),
           (10, 'president', 'pres(ident)?'),
           (11, 'department_head', '(dir(ector)?|head) (of|nursing|pharmacy|programs?|development|clinic(al)?|services|resources|hr|it|marketing|facilities|quality|research|dental|lab(oratory)?)|(nursing|pharmacy|programs?|development|clinic(al)?|services|resources|hr|it|marketing|facilities|quality|research|dental|lab(oratory)?) dir(ector)?|manager'),
           (12, 'clinician', 'physician|surgeon|dentist|psychiatrist|pharmacist|nurse'),
           (13, 'board', 'trustee|dir(ector)?|board|chair(man|woman|person)?|secretary|treas(urer)?')
),
titles AS (
    SELECT title, arg_min(role, priority) AS named_role
    FROM (SELECT DISTINCT title FROM personnel)
    JOIN roles ON regexp_matches(
        regexp_replace(lower(replace(title, '.', '')), '[^a-z0-9]+', ' ', 'g'), '\b(' || words || ')\b')
    GROUP BY title
)
SELECT f.tax_prd_yr, length(totrevenue::VARCHAR)::INT AS size_band, coalesce(named_role, 'other') AS role,
       count(*) AS people, sum(total_comp)::BIGINT AS total_pay, avg(total_comp) AS mean_pay,
       min(total_comp) AS lowest_pay, max(total_comp) AS highest_pay
FROM {{paid_personnel}} p JOIN {{cohort_filings}} f ON f.id = p.filing_id LEFT JOIN titles USING (title)
WHERE total_comp > 0
GROUP BY ALL
