-- The rows of each stored table that break each of the five rules.
WITH judged(table_name, broken) AS (
    SELECT 'organizations', [
        ein IS NULL OR name IS NULL,
        greatest(length(ein), length(zipcode), length(ntee_code), length(classification),
                 length(activity)) > 10
            OR length(city) > 100 OR length(state) > 2 OR length(subseccd) > 5
            OR greatest(length(ruling_date), length(tax_period)) > 6,
        count(ein) OVER (PARTITION BY ein) > 1, false, false]
    FROM organizations
    UNION ALL
    SELECT 'filings', [
        id IS NULL OR ein IS NULL OR tax_prd IS NULL,
        greatest(length(ein), length(form_type), length(zipcode)) > 10
            OR length(tax_prd) > 6 OR length(city) > 100 OR length(state) > 2,
        count(id) OVER (PARTITION BY id) > 1,
        count(ein || tax_prd) OVER (PARTITION BY ein, tax_prd) > 1,
        ein NOT IN (SELECT ein FROM organizations WHERE ein IS NOT NULL) AND ein IS NOT NULL]
    FROM filings
    UNION ALL
    SELECT 'personnel', [
        id IS NULL, length(ein) > 10, count(id) OVER (PARTITION BY id) > 1,
        count(ein || tax_prd_yr || person_name || title)
            OVER (PARTITION BY ein, tax_prd_yr, person_name, title) > 1,
        filing_id NOT IN (SELECT id FROM filings WHERE id IS NOT NULL) AND filing_id IS NOT NULL]
    FROM personnel
    UNION ALL
    SELECT 'ai_analyses', [
        id IS NULL OR ein IS NULL OR model IS NULL, length(ein) > 10 OR length(model) > 60,
        count(id) OVER (PARTITION BY id) > 1, count(filing_id) OVER (PARTITION BY filing_id) > 1,
        filing_id NOT IN (SELECT id FROM filings WHERE id IS NOT NULL) AND filing_id IS NOT NULL]
    FROM ai_analyses
    UNION ALL
    SELECT 'job_runs', [
        id IS NULL OR job IS NULL OR status IS NULL, length(job) > 30 OR length(status) > 20,
        count(id) OVER (PARTITION BY id) > 1, false, false]
    FROM job_runs
),
checks AS (
    SELECT table_name, unnest(range(1, 6)) AS rule_no,
           unnest(['not_null', 'length', 'primary_key', 'unique', 'foreign_key']) AS rule
    FROM unnest(['organizations', 'filings', 'personnel', 'ai_analyses', 'job_runs']) t(table_name)
)
SELECT table_name, rule, count(broken) AS checked, count(*) FILTER (broken[rule_no]) AS violations
FROM checks LEFT JOIN judged USING (table_name)
GROUP BY ALL
