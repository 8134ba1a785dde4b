-- Control totals of the filings by year.
SELECT tax_prd_yr, count(*) AS filings, count(DISTINCT ein) AS organizations,
       sum(totrevenue)::BIGINT AS total_revenue, sum(surplus)::BIGINT AS total_surplus,
       sum(length(raw_json))::BIGINT AS json_chars, count(margin_pct) AS margins,
       count(*) FILTER (state IS NULL) AS null_states, count(*) FILTER (state = '') AS empty_states
FROM {{derived_filings}}
GROUP BY tax_prd_yr
