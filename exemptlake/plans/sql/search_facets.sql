-- The states, sector letters, years and revenue range that the search offers.
WITH cohort AS (
    SELECT o.state, left(ntee_code, 1) AS letter, tax_prd_yr, totrevenue,
           f.id IN (SELECT filing_id FROM personnel) AS staffed
    FROM {{cohort_filings}} f LEFT JOIN organizations o USING (ein)
)
SELECT coalesce(list_sort(list_distinct(list(state) FILTER (staffed))), []) AS states,
       coalesce(list_sort(list_distinct(list(letter))), []) AS ntees,
       coalesce(list_reverse_sort(list_distinct(list(tax_prd_yr) FILTER (staffed))), []) AS years,
       min(totrevenue) AS rev_min, max(totrevenue) AS rev_max
FROM cohort
