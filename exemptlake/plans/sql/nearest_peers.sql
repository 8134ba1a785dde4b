-- Each large organization's five closest peers by revenue, from all pairs in its market.
WITH members AS (SELECT * FROM {{latest_filings}} WHERE state <> '' AND ntee_code <> '')
SELECT a.ein,
       row_number() OVER (PARTITION BY a.ein ORDER BY abs(a.totrevenue - b.totrevenue), b.ein)::INT
           AS position,
       b.ein AS peer_ein, abs(a.totrevenue - b.totrevenue) AS revenue_gap,
       b.totrevenue AS peer_revenue, b.margin_pct AS peer_margin_pct
FROM members a
JOIN members b ON a.state = b.state AND left(a.ntee_code, 1) = left(b.ntee_code, 1) AND a.ein <> b.ein
QUALIFY position <= 5
