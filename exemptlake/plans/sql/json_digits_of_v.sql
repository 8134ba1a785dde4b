-- An expression: the JSON value v if it is a string or an integer, else null.
if(json_type(v) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), v ->> '$', NULL)
