-- Each EIN with the least EIN that it can reach through shared people.
WITH RECURSIVE links AS (
    SELECT unnest([ein_a, ein_b]) AS ein, unnest([ein_b, ein_a]) AS other FROM {{shared_people_pairs}}
),
reached(ein, origin) AS (
    SELECT DISTINCT ein, ein FROM personnel WHERE ein IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (ein) WHERE origin < other
)
SELECT ein, min(origin) AS network_ein, count(*) OVER (PARTITION BY min(origin)) AS network_size,
       (SELECT count(*) FROM links WHERE links.ein = reached.ein) AS links
FROM reached
GROUP BY ein
