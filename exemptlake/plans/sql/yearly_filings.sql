-- The last filing of each EIN and year.
SELECT * FROM {{derived_filings}}
QUALIFY tax_prd = max(tax_prd) OVER (PARTITION BY ein, tax_prd_yr)
