-- Each stored organization's latest filing.
SELECT * FROM {{stored_histories}} WHERE position = 1
