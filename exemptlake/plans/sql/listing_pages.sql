-- The last fetch of each page, and whether all pages before it are there and full.
WITH fetches AS (
    SELECT *, upper(state) AS search_state, if(http_status = 200, try_cast(body AS JSON), NULL) AS doc,
           coalesce(json_extract(doc, '$.organizations[*]'), []) AS records
    FROM search_pages
    WHERE ntee = '4' AND c_code = '3' AND upper(state) IN {{searched_states}}
    QUALIFY row_number() OVER (PARTITION BY crawl_id, upper(state), page ORDER BY fetch_id DESC) = 1
)
SELECT *, page = count(*) FILTER (page >= 0 AND len(records) >= 25) OVER earlier AS reached
FROM fetches
WINDOW earlier AS (PARTITION BY crawl_id, search_state ORDER BY page
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
