-- What an enrichment writes and loses for each organization without a filing.
WITH judged AS (
    SELECT ein, bool_or(refused) OVER (PARTITION BY fetch_id) AS dropped FROM {{mapped_filings}}
)
SELECT ein, (SELECT count(DISTINCT fetch_id) FROM org_documents d WHERE d.ein = o.ein) AS documents,
       count(*) FILTER (NOT dropped) AS written, count(*) FILTER (dropped) AS errored,
       if(written > 0, TIMESTAMPTZ '2026-07-01 00:00:00+00', o.last_refreshed_at) AS last_refreshed_at
FROM organizations o ANTI JOIN filings USING (ein) LEFT JOIN judged USING (ein)
GROUP BY o.ein, o.last_refreshed_at
