-- The records that an ingest writes or loses, per listing.
SELECT crawl_id, search_state, count(*) AS records,
       count(*) FILTER (problem IN ('bad_ein', 'bad_major')) AS dropped,
       count(*) FILTER (problem = 'refused') AS refused, refused = 0 AS accepted,
       if(accepted, records - dropped, 0) AS written, records - written AS errored
FROM {{map_organizations}}
GROUP BY crawl_id, search_state
