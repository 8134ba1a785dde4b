-- The pages and records taken from each listing, and why it goes no further.
SELECT crawl_id, search_state, count(*) FILTER (reached AND len(records) > 0)::INT AS pages,
       sum(if(reached, len(records), 0))::BIGINT AS records,
       coalesce(max(if(json_type(doc) = 'OBJECT', 'complete', 'failed'))
                    FILTER (reached AND len(records) < 25), 'waiting') AS progress
FROM {{listing_pages}}
GROUP BY crawl_id, search_state
