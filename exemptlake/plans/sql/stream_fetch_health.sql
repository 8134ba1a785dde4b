-- The outcomes of distinct requests per source and UTC hour.
WITH fetches AS (
    SELECT 'search_pages' AS source, fetch_id, fetched_at, http_status FROM search_pages
    UNION
    SELECT 'org_documents', fetch_id, fetched_at, http_status FROM org_documents
)
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS fetches,
       count(*) FILTER (http_status = 200) AS ok, count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status IS NULL) AS no_answer,
       count(*) FILTER (http_status NOT IN (200, 404)) AS failed
FROM fetches
GROUP BY ALL
