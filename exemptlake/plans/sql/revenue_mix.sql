-- The amount and share of eight sources of revenue by sector and year.
WITH sources AS (
    SELECT coalesce(left(ntee_code, 1), '') AS ntee_letter, tax_prd_yr, totrevenue,
           unnest(['prgmservrev', 'grscontribs', 'investinc', 'royaltsinc', 'netrntlinc',
                   'netincfndrsng', 'netincgaming', 'miscrevtot']) AS source,
           unnest([prgmservrev, grscontribs, investinc, royaltsinc, netrntlinc,
                   netincfndrsng, netincgaming, miscrevtot]) AS dollars
    FROM {{derived_filings}} JOIN organizations USING (ein) JOIN {{backfill_filing_fields}} USING (id)
    WHERE totrevenue > 0
)
SELECT ntee_letter, tax_prd_yr, source, count(*) FILTER (dollars <> 0) AS reporting,
       coalesce(sum(dollars), 0)::BIGINT AS amount, amount / sum(totrevenue) AS share
FROM sources
GROUP BY ntee_letter, tax_prd_yr, source
