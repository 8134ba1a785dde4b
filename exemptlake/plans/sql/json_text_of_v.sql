-- An expression: the JSON value v as text, with '' for absent, null, zero and false.
if(v IS NULL OR v::VARCHAR IN ('null', '0', '0.0', 'false'), '', v ->> '$')
