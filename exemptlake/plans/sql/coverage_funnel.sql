-- How many organizations have got how far through the loads, per state and in total.
WITH staff AS (
    SELECT ein, count(DISTINCT tax_prd_yr) AS years, count(*) AS size FROM personnel GROUP BY ein
)
SELECT grouping(state) = 1 AS is_total, state, count(*) AS organizations,
       count(*) FILTER (ein IN (SELECT ein FROM filings)) AS with_filings,
       count(*) FILTER (ein IN (SELECT ein FROM {{plausible_filings}})) AS with_plausible,
       count(*) FILTER (ein IN (SELECT ein FROM {{cohort_filings}})) AS with_cohort,
       count(size) AS with_personnel,
       count(*) FILTER (ein IN (SELECT ein FROM ai_analyses)) AS with_analysis,
       coalesce(sum(years), 0)::BIGINT AS loaded_years, coalesce(sum(size), 0)::BIGINT AS personnel_rows
FROM organizations LEFT JOIN staff USING (ein)
GROUP BY ROLLUP (state)
