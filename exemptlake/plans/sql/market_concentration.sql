-- The leader, top-four share and sum of squared shares of each state, sector and year.
WITH members AS (
    SELECT o.state, left(ntee_code, 1) AS ntee_letter, tax_prd_yr, ein, totrevenue,
           totrevenue / sum(totrevenue) OVER market AS share,
           row_number() OVER (market ORDER BY totrevenue DESC, ein) AS place
    FROM {{yearly_filings}} JOIN organizations o USING (ein)
    WHERE totrevenue > 0 AND o.state <> '' AND ntee_code <> ''
    WINDOW market AS (PARTITION BY o.state, left(ntee_code, 1), tax_prd_yr)
)
SELECT state, ntee_letter, tax_prd_yr, count(*) AS organizations,
       sum(totrevenue)::BIGINT AS total_revenue, arg_min(ein, place) AS leader_ein,
       sum(totrevenue) FILTER (place <= 4) / total_revenue AS top4_share, sum(share * share) AS hhi
FROM members
GROUP BY state, ntee_letter, tax_prd_yr
