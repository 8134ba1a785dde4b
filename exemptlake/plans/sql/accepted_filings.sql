-- The mapped filings of stored organizations, from documents without a refused one.
SELECT * EXCLUDE (refused), TIMESTAMPTZ '2026-07-01 00:00:00+00' AS ingested_at
FROM {{mapped_filings}} SEMI JOIN organizations USING (ein)
QUALIFY NOT bool_or(refused) OVER (PARTITION BY fetch_id)
