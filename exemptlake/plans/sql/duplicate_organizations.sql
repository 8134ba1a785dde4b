-- The pairs in one town whose names have a trigram similarity of 0.7 or more.
WITH names AS {{name_trigrams}}
SELECT a.ein AS ein_a, b.ein AS ein_b, state, city,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM names a JOIN names b USING (state, city)
WHERE a.ein < b.ein AND state <> '' AND city <> '' AND len(a.grams) > 0 AND similarity >= 0.7
