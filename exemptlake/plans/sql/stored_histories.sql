-- The filing histories of stored organizations.
SELECT * FROM {{filing_history}} SEMI JOIN organizations USING (ein)
