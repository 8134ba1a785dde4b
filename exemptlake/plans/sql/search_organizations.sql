-- The 2,000 hits with the greatest revenue.
SELECT row_number() OVER (ORDER BY totrevenue DESC, ein, tax_prd)::INT AS position,
       * EXCLUDE (tax_prd)
FROM {{search_hits}}
QUALIFY position <= 2000
