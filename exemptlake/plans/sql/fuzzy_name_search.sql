-- The organizations whose names have a trigram similarity of 0.3 or more to a search text.
WITH texts AS (
    SELECT search_id, [{{trigrams_of_v}} FOR v IN [search_text]][1] AS asked FROM saved_searches
)
SELECT search_id, ein, name,
       len(list_intersect(asked, grams)) / len(list_distinct(asked || grams)) AS similarity,
       row_number() OVER (PARTITION BY search_id ORDER BY similarity DESC, ein)::INT AS position
FROM texts JOIN {{name_trigrams}} ON list_has_any(asked, grams)
WHERE similarity >= 0.3
