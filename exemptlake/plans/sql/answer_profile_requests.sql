-- The active filing and roster totals of each distinct request.
WITH history AS {{stored_histories}},
resolved AS (
    SELECT DISTINCT request_id, r.ein, h.ein IS NOT NULL AS found, h.filing_id AS latest_id,
           if(found, coalesce(nullif(tax_year, 0), tax_prd_yr), NULL) AS active_year
    FROM profile_requests r LEFT JOIN history h ON h.ein = r.ein AND position = 1
),
rosters AS (
    SELECT ein, tax_prd_yr AS active_year, count(*) AS size, sum(total_comp)::BIGINT AS pay
    FROM {{paid_personnel}} GROUP BY ALL
)
SELECT request_id, ein, found, active_year,
       coalesce((SELECT arg_max(filing_id, tax_prd) FROM history h
                 WHERE h.ein = r.ein AND h.tax_prd_yr = r.active_year), latest_id) AS active_filing_id,
       (SELECT nullif(count(*), 0) FROM history h WHERE h.ein = r.ein) AS filings,
       if(found, coalesce(size, 0), NULL) AS people, if(found, coalesce(pay, 0), NULL) AS total_comp
FROM resolved r LEFT JOIN rosters USING (ein, active_year)
