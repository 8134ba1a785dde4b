-- The organizations after the ingest: each EIN's first row, overlaid with eight columns of its last.
WITH applied AS (
    SELECT * EXCLUDE (crawl_id, search_state, problem), TIMESTAMPTZ '2026-07-01 00:00:00+00' AS run_time
    FROM {{map_organizations}}
    QUALIFY count(*) FILTER (problem = 'refused') OVER (PARTITION BY crawl_id, search_state) = 0
        AND problem IS NULL
),
firsts AS (
    SELECT * FROM (SELECT * FROM organizations UNION ALL BY NAME SELECT * FROM applied)
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY fetch_id NULLS FIRST, position) = 1
),
lasts AS (
    SELECT * FROM (SELECT * FROM organizations UNION ALL BY NAME SELECT * FROM applied)
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY fetch_id DESC NULLS LAST, position DESC) = 1
)
SELECT ein, l.name, l.city, l.state, l.zipcode, l.ntee_code, f.ntee_major, f.subseccd, f.ruling_date,
       l.asset_cd, l.income_cd, f.affiliation, f.classification, f.deductibility, f.foundation,
       f.activity, f.organization, f.status, l.tax_period, f.acct_pd, f.filing_req_cd, f.sort_name,
       lower(trim(l.name, ' ')) AS name_normalized,
       coalesce(f.run_time, f.first_seen_at) AS first_seen_at,
       coalesce(l.run_time, l.last_refreshed_at) AS last_refreshed_at,
       CASE WHEN f.run_time IS NOT NULL THEN 'inserted' WHEN l.run_time IS NOT NULL THEN 'updated'
            ELSE 'kept' END AS action
FROM firsts f JOIN lasts l USING (ein)
