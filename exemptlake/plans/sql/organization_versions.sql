-- The runs of sightings in which an organization's name, place and sector stay the same.
WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY ein ORDER BY fetch_id, position) AS turn,
           turn - row_number() OVER (PARTITION BY ein, name, city, state, ntee_code
                                     ORDER BY fetch_id, position) AS run
    FROM {{map_organizations}} JOIN (SELECT DISTINCT fetch_id, fetched_at FROM search_pages) USING (fetch_id)
    WHERE problem IS NULL
)
SELECT ein, row_number() OVER in_turn::INT AS version_no, name, city, state, ntee_code,
       count(*) AS sightings, arg_min(fetched_at, turn) AS valid_from,
       lead(arg_min(fetched_at, turn)) OVER in_turn AS valid_to
FROM sightings
GROUP BY ein, name, city, state, ntee_code, run
WINDOW in_turn AS (PARTITION BY ein ORDER BY min(turn))
