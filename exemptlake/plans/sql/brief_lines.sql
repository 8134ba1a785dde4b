-- The three texts within each organization's brief.
WITH finances AS (
    SELECT ein, string_agg(
               tax_prd_yr || ': Revenue ' || money[1] || ', Surplus ' || money[2]
                   || ', Margin ' || coalesce([{{percent_text_of_v}} FOR v IN [margin_pct]][1], 'N/A')
                   || ', Employees ' || coalesce(nullif(noemployees, 0)::VARCHAR, 'N/A'),
               chr(10) ORDER BY tax_prd_yr, tax_prd) AS finance_lines
    FROM (SELECT *, [{{money_text_of_v}} FOR v IN [totrevenue, surplus]] AS money
          FROM {{derived_filings}})
    GROUP BY ein
),
people AS (
    SELECT r.ein, string_agg(
               concat_ws(' | ', r.tax_prd_yr, coalesce(p.person_name, 'null'), coalesce(p.title, 'null'),
                         'Total: ' || total_text, 'YoY: ' || nullif(pct_text, '—')),
               chr(10) ORDER BY position) AS lines
    FROM {{roster_report}} r JOIN {{paid_personnel}} p ON p.id = personnel_id
    WHERE total_comp > 0 AND position <= 20
    GROUP BY r.ein
)
SELECT ein, tax_prd_yr AS active_year,
       format('{} (EIN: {}, NTEE: {}, {}, {})', name, ein, coalesce(ntee_code, 'null'),
              coalesce(city, 'null'), coalesce(state, 'null')) AS identity_line,
       finance_lines, coalesce(lines, '') AS people_lines
FROM {{active_filings}}
JOIN organizations USING (ein) JOIN finances USING (ein) LEFT JOIN people USING (ein)
