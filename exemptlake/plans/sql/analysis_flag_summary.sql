-- Each warning flag by year, with the finances of the filings that it was raised on.
WITH raised AS (
    SELECT DISTINCT id, filing_id, lower(trim(element ->> '$', ' ')) AS flag
    FROM (SELECT *, unnest(json_extract(try_cast(flags AS JSON), '$[*]')) AS element FROM ai_analyses)
    WHERE json_type(element) = 'VARCHAR'
)
SELECT flag, tax_prd_yr, count(*) AS analyses, count(DISTINCT ein) AS organizations,
       count(*) FILTER (surplus < 0) AS in_deficit, sum(totrevenue)::BIGINT AS total_revenue
FROM raised JOIN {{derived_filings}} f ON f.id = filing_id
WHERE flag <> ''
GROUP BY ALL
