-- Each landed archive with the verdict of a load.
WITH named AS (
    SELECT DISTINCT archive_id, file_path, zip_bytes IS NULL AS is_missing,
           coalesce(listed_bytes, octet_length(zip_bytes)) AS size_bytes,
           regexp_extract(file_path, '(?:^|/)(\d{4})/(\d{4})_TEOS_XML_(\d\d[A-Z])\.zip$',
                          ['folder', 'year', 'suffix']) AS parts,
           parts['year'] <> '' AND parts['year'] = parts['folder'] AS well_named
    FROM return_archives
)
SELECT archive_id, file_path, if(well_named, parts.year, NULL)::INT AS archive_year,
       if(well_named, parts.suffix, NULL) AS suffix, size_bytes,
       CASE WHEN NOT well_named THEN 'other_name'
            WHEN archive_year NOT BETWEEN 2023 AND 2025
                 OR NOT regexp_full_match(suffix, '(0[1-9]|10)A') THEN 'out_of_scope'
            WHEN is_missing THEN 'missing'
            WHEN size_bytes > 419430400 THEN 'too_large'
            ELSE 'selected'
       END AS verdict
FROM named
