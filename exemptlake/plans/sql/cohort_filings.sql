-- The filings of large organizations that pay their officers.
SELECT * FROM {{derived_filings}} WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000
