-- The rows that go with organizations out of good standing and filings from before 2020.
WITH closed AS (SELECT ein FROM organizations WHERE status <> 1),
doomed AS (
    SELECT id, ein, if(tax_prd_yr < 2020, 'direct', 'cascade') AS cause
    FROM {{derived_filings}} WHERE tax_prd_yr < 2020 OR ein IN (SELECT ein FROM closed)
)
SELECT 'organizations' AS table_name, NULL::BIGINT AS id, ein, 'direct' AS cause FROM closed
UNION ALL
SELECT 'filings', * FROM doomed
UNION ALL
SELECT 'personnel', id, ein, 'cascade' FROM personnel WHERE filing_id IN (SELECT id FROM doomed)
UNION ALL
SELECT 'ai_analyses', id, ein, 'cascade' FROM ai_analyses WHERE filing_id IN (SELECT id FROM doomed)
