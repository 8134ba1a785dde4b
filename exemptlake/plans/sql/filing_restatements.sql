-- The amounts that differ between the first and the last accepted fetch of a filing.
WITH versions AS (
    FROM {{mapped_filings}}
    QUALIFY NOT bool_or(refused) OVER (PARTITION BY fetch_id)
        AND position = max(position) OVER (PARTITION BY fetch_id, tax_prd)
)
SELECT ein, tax_prd, column_name,
       first(amount ORDER BY fetch_id) AS first_amount,
       last(amount ORDER BY fetch_id) AS last_amount,
       min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM versions UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    totrevenue, totfuncexpns, totassetsend, totliabend, netassetsend, prgmservrev, investinc,
    othrevnue, grscontribs, fedgrnts, totprgmexpns, totgrants, totmgmtexpns, totfndrsng,
    compnsatncurrofcr, othrsalwages, payrolltx))
GROUP BY ein, tax_prd, column_name
HAVING first_amount IS DISTINCT FROM last_amount
