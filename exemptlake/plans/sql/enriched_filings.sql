-- The filings after enriching the organizations that had none. New rows have no id here.
SELECT *, 'kept' AS action FROM filings
UNION ALL BY NAME
SELECT * FROM {{refreshed_filings}} ANTI JOIN filings USING (ein)
