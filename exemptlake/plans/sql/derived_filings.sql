-- The filings with their derived columns. Percentages are worked out in whole hundredths.
SELECT *,
       CAST(left(tax_prd, 4) AS SMALLINT) AS tax_prd_yr,
       totrevenue - totfuncexpns AS surplus,
       [{{percent_of_v}} FOR v IN [[surplus, totrevenue]]][1] AS margin_pct,
       [{{percent_of_v}} FOR v IN [[coalesce(prgmservrev, 0), totrevenue]]][1] AS program_rev_pct
FROM filings
