-- The eleven fields promoted out of each filing's raw JSON.
WITH parsed AS (
    SELECT id, ein, tax_prd, try_cast(raw_json AS JSON) AS doc,
           [try_cast({{json_amount_of_v}} AS BIGINT) FOR v IN json_extract(doc, [
               'royaltsinc', 'miscrevtot', 'grsincfndrsng', 'netincfndrsng', 'profndraising',
               'grsincgaming', 'netincgaming', 'netrntlinc', 'txexmptbndsend'])] AS amounts,
           [{{json_digits_of_v}} FOR v IN [json_extract(doc, 'nonpfrea')]][1] AS code,
           json_extract(doc, 'unrelbusinc') AS answer
    FROM filings
)
SELECT id, ein, tax_prd, amounts[1] AS royaltsinc, amounts[2] AS miscrevtot,
       amounts[3] AS grsincfndrsng, amounts[4] AS netincfndrsng, amounts[5] AS profndraising,
       amounts[6] AS grsincgaming, amounts[7] AS netincgaming, amounts[8] AS netrntlinc,
       amounts[9] AS txexmptbndsend,
       CASE WHEN json_type(answer) = 'BOOLEAN' THEN answer::BOOLEAN
            WHEN regexp_full_match(answer ->> '$', '\s*[Yy]\s*') THEN true
            WHEN regexp_full_match(answer ->> '$', '\s*[Nn]\s*') THEN false
       END AS unrelbusinc,
       if(length(code) <= 10, code, NULL) AS nonpfrea
FROM parsed
