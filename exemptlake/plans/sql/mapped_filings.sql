-- The elements with a tax period as typed rows.
WITH loose AS (
    SELECT *,
           [{{json_text_of_v}} FOR v IN json_extract(element_json, [
               '$.tax_prd', '$.formtype', '$.form_type', '$.orgs[0].name', '$.address', '$.city',
               '$.state', '$.zipcode', '$.pdf_url'])] AS texts,
           [{{json_amount_of_v}} FOR v IN json_extract(element_json, [
               'totrevenue', 'totfuncexpns', 'totassetsend', 'totliabend', 'netassetsend',
               'prgmservrev', 'investinc', 'othrevnue', 'grscontribs', 'fedgrnts', 'totprgmexpns',
               'totgrants', 'totmgmtexpns', 'totfndrsng', 'compnsatncurrofcr', 'othrsalwages',
               'payrolltx'])] AS amounts,
           [{{json_count_of_v}} FOR v IN json_extract(element_json, [
               'noemployees', 'noemplyeesw2', 'noindcontractor'])] AS counts,
           try_cast(amounts AS BIGINT[]) AS a, try_cast(counts AS INT[]) AS c
    FROM {{filing_elements}}
)
SELECT fetch_id, position, ein, texts[1] AS tax_prd, coalesce(nullif(texts[2], ''), texts[3]) AS form_type,
       texts[4] AS org_name, texts[5] AS address, texts[6] AS city, texts[7] AS state,
       texts[8] AS zipcode, a[1] AS totrevenue, a[2] AS totfuncexpns, a[3] AS totassetsend,
       a[4] AS totliabend, a[5] AS netassetsend, a[6] AS prgmservrev, a[7] AS investinc,
       a[8] AS othrevnue, a[9] AS grscontribs, a[10] AS fedgrnts, a[11] AS totprgmexpns,
       a[12] AS totgrants, a[13] AS totmgmtexpns, a[14] AS totfndrsng, a[15] AS compnsatncurrofcr,
       a[16] AS othrsalwages, a[17] AS payrolltx, c[1] AS noemployees, c[2] AS noemplyeesw2,
       c[3] AS noindcontractor, texts[9] AS pdf_url, source_url, element_json::VARCHAR AS raw_json,
       list_count(a) < list_count(amounts) OR list_count(c) < list_count(counts)
           OR NOT regexp_full_match(left(tax_prd, 4), '\s*[+-]?\d+\s*')
           OR length(tax_prd) > 6 OR length(state) > 2 OR length(city) > 100
           OR greatest(length(ein), length(form_type), length(zipcode)) > 10 AS refused
FROM loose
WHERE texts[1] <> ''
