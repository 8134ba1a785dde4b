-- An expression: the percentage v with one decimal, or null.
if(v < 0, '-', '') || printf('%.1f', (abs(v) + if(abs(v) % 1 = 0.25, 0.01, 0))::DOUBLE) || '%'
