-- An expression: the distinct trigrams of the padded words in the text v.
list_distinct(flatten([
    [substr('  ' || word || ' ', i, 3) FOR i IN range(1, length(word) + 2)]
    FOR word IN regexp_extract_all(lower(v), '[\pL\pN]+')
]))
