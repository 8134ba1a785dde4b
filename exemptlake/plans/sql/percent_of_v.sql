-- An expression: v[1] as a percentage of v[2], with two decimals and halves away from zero.
CAST(sign(v[1]) * sign(v[2])
     * ((abs(v[1])::HUGEINT * 20000 + abs(v[2])) // nullif(2 * abs(v[2])::HUGEINT, 0))
     AS DECIMAL(25, 0)) * 0.01
