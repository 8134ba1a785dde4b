-- An expression: the dollars v in short form.
coalesce(if(v < 0, '-$', '$') || CASE
    WHEN abs(v) >= 1e9 THEN printf('%.1f', (abs(v) + (abs(v) % 1e9 = 25e7)::INT) / 1e9) || 'B'
    WHEN abs(v) >= 1e6 THEN printf('%.1f', (abs(v) + (abs(v) % 1e6 = 25e4)::INT) / 1e6) || 'M'
    WHEN abs(v) >= 1e3 THEN (abs(v) + 500) // 1000 || 'K'
    ELSE abs(v)::VARCHAR
END, '—')
