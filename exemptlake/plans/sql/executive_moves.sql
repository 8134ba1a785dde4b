-- Paid people who left one roster and joined another in the next year.
WITH seats AS {{rare_seats}},
rosters AS (SELECT ein, tax_prd_yr, list(DISTINCT person) AS names FROM {{named_listings}} GROUP BY ALL)
SELECT a.person, a.ein AS from_ein, b.ein AS to_ein, b.tax_prd_yr AS move_year,
       a.pay AS from_pay, b.pay AS to_pay
FROM seats a
JOIN seats b ON b.person = a.person AND b.tax_prd_yr = a.tax_prd_yr + 1 AND b.ein <> a.ein
JOIN rosters vacated ON vacated.ein = a.ein AND vacated.tax_prd_yr = b.tax_prd_yr
JOIN rosters entered ON entered.ein = b.ein AND entered.tax_prd_yr = a.tax_prd_yr
WHERE a.pay > 0 AND b.pay > 0
  AND NOT list_contains(vacated.names, a.person) AND NOT list_contains(entered.names, a.person)
