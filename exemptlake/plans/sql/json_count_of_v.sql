-- An expression: like an amount, but a string must be an integer.
if(json_type(v) = 'VARCHAR' AND NOT regexp_full_match(v ->> '$', '\s*[+-]?\d+\s*'),
   NULL, {{json_amount_of_v}})
