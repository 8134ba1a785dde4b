-- The organizations without a filing, numbered by EIN overall and within their state.
SELECT ein, state, row_number() OVER (ORDER BY ein) AS position,
       row_number() OVER (PARTITION BY state ORDER BY ein) AS state_position
FROM organizations ANTI JOIN filings USING (ein)
