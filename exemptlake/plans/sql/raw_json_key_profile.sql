-- The top-level keys of the stored raw JSON by type.
WITH members AS (
    SELECT tax_prd_yr, unnest(json_keys(doc)) AS json_key, unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT *, try_cast(raw_json AS JSON) AS doc FROM {{derived_filings}})
    WHERE json_type(doc) = 'OBJECT'
)
SELECT json_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS json_type,
       count(*) AS filings, min(tax_prd_yr) AS first_year, max(tax_prd_yr) AS last_year,
       json_key IN (SELECT column_name FROM (DESCRIBE filings)) AS is_column
FROM members
GROUP BY 1, 2
