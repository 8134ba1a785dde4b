-- 41 log-spaced thresholds, with the cohort filings and EINs at or above each.
WITH cohort AS {{cohort_filings}},
bounds AS (
    SELECT ln(coalesce(min(totrevenue), 1e7)) AS low, ln(coalesce(max(totrevenue), 1e9)) AS high,
           unnest(range(41))::INT AS stop_no
    FROM cohort
),
stops AS (
    SELECT stop_no, floor(exp(low + stop_no / 40 * (high - low)) + 0.5)::BIGINT AS threshold
    FROM bounds
)
SELECT stop_no, threshold, count(ein) AS filings, count(DISTINCT ein) AS organizations
FROM stops LEFT JOIN cohort ON totrevenue >= threshold
GROUP BY ALL
