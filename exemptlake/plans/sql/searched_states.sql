-- Postal codes of the 50 states, the District of Columbia and Puerto Rico.
SELECT unnest(string_split(
    'AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT '
    || 'NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR', ' '))
    AS search_state
