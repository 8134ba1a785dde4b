-- The search records as typed rows, each with its problem.
WITH loose AS (
    SELECT *, nullif(regexp_extract(replace(ein_text, '-', ''), '^\s*0*(\d+)\s*$', 1), '') AS digits,
           [{{json_text_of_v}} FOR v IN json_extract(record_json, [
               'name', 'strname', 'city', 'state', 'zipcode', 'ntee_code', 'subseccd', 'ruling_date',
               'classification', 'activity', 'tax_period', 'sort_name'])] AS texts,
           [{{json_count_of_v}} FOR v IN json_extract(record_json, [
               'ntee_major', 'asset_cd', 'income_cd', 'affiliation', 'deductibility', 'foundation',
               'organization', 'status', 'acct_pd', 'filing_req_cd'])] AS numbers,
           try_cast(numbers AS SMALLINT[]) AS codes
    FROM {{search_records}}
)
SELECT fetch_id, position, crawl_id, search_state, repeat('0', 9 - length(digits)) || digits AS ein,
       left(coalesce(nullif(texts[1], ''), texts[2]), 500) AS name, texts[3] AS city,
       texts[4] AS state, texts[5] AS zipcode, texts[6] AS ntee_code, nullif(codes[1], 0) AS ntee_major,
       texts[7] AS subseccd, texts[8] AS ruling_date, codes[2] AS asset_cd, codes[3] AS income_cd,
       codes[4] AS affiliation, texts[9] AS classification, codes[5] AS deductibility,
       codes[6] AS foundation, texts[10] AS activity, codes[7] AS organization, codes[8] AS status,
       texts[11] AS tax_period, codes[9] AS acct_pd, codes[10] AS filing_req_cd, texts[12] AS sort_name,
       CASE WHEN ein IS NULL THEN 'bad_ein'
            WHEN json_type(record_json, 'ntee_major') = 'VARCHAR'
                 AND (record_json ->> 'ntee_major') <> '' AND numbers[1] IS NULL THEN 'bad_major'
            WHEN list_count(codes) < list_count(numbers)
                 OR greatest(length(ein), length(zipcode), length(ntee_code), length(classification),
                             length(activity)) > 10
                 OR length(city) > 100 OR length(state) > 2 OR length(subseccd) > 5
                 OR greatest(length(ruling_date), length(tax_period)) > 6 THEN 'refused'
       END AS problem
FROM loose
