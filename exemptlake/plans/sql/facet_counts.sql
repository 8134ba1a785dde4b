-- The search hits behind every combination of state, sector and year.
SELECT grouping(state) = 0 AS by_state, grouping(ntee_letter) = 0 AS by_letter,
       grouping(latest_year) = 0 AS by_year, state, ntee_letter, latest_year, count(*) AS hits,
       count(DISTINCT ein) AS organizations, sum(totrevenue)::BIGINT AS total_revenue
FROM (SELECT *, org_state AS state, left(ntee_code, 1) AS ntee_letter FROM {{search_hits}})
GROUP BY CUBE (state, ntee_letter, latest_year)
HAVING hits > 0
