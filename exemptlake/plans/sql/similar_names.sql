-- The pairs anywhere whose names have a trigram similarity of 0.8 or more.
WITH postings AS (SELECT ein, state, len(grams) AS size, unnest(grams) AS gram FROM {{name_trigrams}})
SELECT a.ein AS ein_a, b.ein AS ein_b, count(*) / (a.size + b.size - count(*)) AS similarity,
       coalesce(a.state = b.state AND a.state <> '', false) AS same_state
FROM postings a JOIN postings b ON a.gram = b.gram AND a.ein < b.ein
GROUP BY a.ein, b.ein, a.size, b.size, a.state, b.state
HAVING similarity >= 0.8
