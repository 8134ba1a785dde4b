-- The listings, pages and records of each searched state.
SELECT search_state, count(DISTINCT crawl_id) AS listings, count(DISTINCT fetch_id) AS pages,
       count(fetch_id) AS records
FROM {{searched_states}} LEFT JOIN {{search_records}} USING (search_state)
GROUP BY search_state
