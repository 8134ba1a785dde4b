-- Each cohort filing's top pay against the filings of the same year, sector and size band.
WITH tops AS (
    SELECT f.id AS filing_id, f.ein, f.tax_prd_yr, coalesce(left(ntee_code, 1), '') AS ntee_letter,
           length(totrevenue::VARCHAR)::INT AS size_band, max(total_comp) AS top_pay
    FROM {{cohort_filings}} f
    JOIN organizations o ON o.ein = f.ein
    JOIN {{paid_personnel}} p ON p.filing_id = f.id
    GROUP BY ALL
)
SELECT *, count(*) OVER peer_group AS peers, rank() OVER (peer_group ORDER BY top_pay DESC) AS pay_rank,
       median(top_pay) OVER peer_group AS peer_median, top_pay / peer_median AS pay_ratio
FROM tops
WHERE top_pay > 0
WINDOW peer_group AS (PARTITION BY tax_prd_yr, ntee_letter, size_band)
