-- The pay changes of each stored organization's latest filing year.
SELECT * FROM {{personnel_changes}} SEMI JOIN {{active_filings}} USING (ein, tax_prd_yr)
