-- The personnel rows that have an EIN, a year and a name.
SELECT * FROM {{paid_personnel}} WHERE ein IS NOT NULL AND tax_prd_yr IS NOT NULL AND person <> ''
