-- The elements that the good documents list, as JSON.
SELECT *, json_type(element_json) = 'OBJECT' AS is_object,
       [{{json_digits_of_v}} FOR v IN [json_extract(element_json, 'tax_prd')]][1] AS period_text
FROM (
    SELECT fetch_id, generate_subscripts(elements, 1)::INT AS position, ein, source_url,
           unnest(elements) AS element_json
    FROM (SELECT DISTINCT *, json_extract(try_cast(body AS JSON), '$.filings_with_data[*]') AS elements
          FROM org_documents WHERE http_status = 200)
)
