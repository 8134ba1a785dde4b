-- Each linked organization with its cluster's least EIN and its member with the most filings.
WITH RECURSIVE links AS (
    SELECT unnest([ein_a, ein_b]) AS ein, unnest([ein_b, ein_a]) AS other
    FROM {{duplicate_organizations}}
),
reached(ein, member) AS (
    SELECT ein, ein FROM links
    UNION
    SELECT other, member FROM reached JOIN links USING (ein)
),
filed AS (SELECT ein AS member, count(*) AS n FROM filings GROUP BY ein)
SELECT ein, min(member) AS cluster_ein, first(member ORDER BY n DESC NULLS LAST, member) AS main_ein,
       count(DISTINCT member) AS cluster_size
FROM reached LEFT JOIN filed USING (member)
GROUP BY ein
