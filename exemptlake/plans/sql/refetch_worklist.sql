-- The stored organizations whose last document request failed and is worth retrying.
WITH fetches AS (
    SELECT DISTINCT ein, fetch_id, fetched_at, http_status,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status NOT IN (200, 404) THEN 'http_error'
                WHEN http_status = 200
                     AND json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
           END AS reason
    FROM org_documents SEMI JOIN organizations USING (ein)
)
SELECT *, max(fetched_at) FILTER (reason IS NULL) OVER (PARTITION BY ein) AS last_answered_at
FROM fetches
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY ein) AND reason IS NOT NULL
