-- An expression: the JSON value v as a truncated double. Strings may be in any plain notation.
trunc(CASE
    WHEN json_type(v) = 'BOOLEAN' THEN (v::VARCHAR = 'true')::DOUBLE
    WHEN regexp_full_match(v ->> '$', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN (v ->> '$')::DOUBLE
END)
