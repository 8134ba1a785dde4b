-- The first 2,000 hits of every saved search.
WITH latest AS (
    SELECT s.*, ein, tax_prd, tax_prd_yr, totrevenue, margin_pct, noemployees, compnsatncurrofcr
    FROM saved_searches s
    JOIN {{derived_filings}} f ON totrevenue >= coalesce(rev_min, 1e7)
    WHERE compnsatncurrofcr >= 50000
    QUALIFY tax_prd_yr = max(tax_prd_yr) OVER (PARTITION BY search_id, ein)
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY totrevenue DESC, ein, tax_prd)::INT AS position,
       ein, o.name AS org_name, o.city AS org_city, o.state AS org_state, ntee_code,
       tax_prd_yr AS latest_year, totrevenue, margin_pct, noemployees,
       compnsatncurrofcr AS total_officer_comp
FROM latest s JOIN organizations o USING (ein)
WHERE (coalesce(rev_max, 0) = 0 OR totrevenue <= rev_max)
  AND (tax_year IS NULL OR tax_year = tax_prd_yr)
  AND (coalesce(s.state, '') = '' OR s.state = o.state)
  AND (coalesce(ntee, '') = '' OR ntee = left(ntee_code, 1))
  AND lower(o.name) LIKE '%' || lower(coalesce(search_text, '')) || '%' ESCAPE '\'
QUALIFY position <= 2000
