-- The unrefreshed amounts that differ from the same key in the raw JSON.
WITH stored AS (
    SELECT id AS filing_id, totrevenue, try_cast(raw_json AS JSON) AS doc,
           unnest(['investinc', 'othrevnue', 'grscontribs', 'fedgrnts', 'totprgmexpns', 'totgrants',
                   'totmgmtexpns', 'totfndrsng', 'compnsatncurrofcr', 'othrsalwages', 'payrolltx'])
               AS column_name,
           unnest([investinc, othrevnue, grscontribs, fedgrnts, totprgmexpns, totgrants,
                   totmgmtexpns, totfndrsng, compnsatncurrofcr, othrsalwages, payrolltx])
               AS stored_value
    FROM filings
)
SELECT filing_id, column_name, stored_value,
       [try_cast({{json_amount_of_v}} AS BIGINT) FOR v IN [json_extract(doc, column_name)]][1]
           AS json_value,
       coalesce(column_name = 'compnsatncurrofcr' AND totrevenue >= 10000000
                AND coalesce(stored_value >= 50000, false) <> coalesce(json_value >= 50000, false),
                false) AS changes_cohort
FROM stored
WHERE json_type(doc) = 'OBJECT' AND stored_value IS DISTINCT FROM json_value
