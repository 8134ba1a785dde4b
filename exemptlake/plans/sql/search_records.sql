-- The records on the taken pages, as JSON.
SELECT *, [{{json_digits_of_v}} FOR v IN [json_extract(record_json, 'ein')]][1] AS ein_text
FROM (
    SELECT fetch_id, generate_subscripts(records, 1)::INT AS position, crawl_id, search_state, page,
           unnest(records) AS record_json
    FROM {{listing_pages}}
    WHERE reached
)
