-- The years without a filing between an EIN's first and last one.
WITH filed AS (SELECT ein, tax_prd_yr FROM {{derived_filings}}),
spans AS (
    SELECT ein, unnest(range(min(tax_prd_yr), max(tax_prd_yr)))::SMALLINT AS missing_year
    FROM filed GROUP BY ein
)
SELECT ein, missing_year, max(tax_prd_yr) FILTER (tax_prd_yr < missing_year) AS year_before,
       min(tax_prd_yr) FILTER (tax_prd_yr > missing_year) AS year_after
FROM spans JOIN filed USING (ein)
GROUP BY ein, missing_year
HAVING NOT bool_or(tax_prd_yr = missing_year)
