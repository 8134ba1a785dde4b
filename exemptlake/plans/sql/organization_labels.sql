-- Each organization's normalized name and sector labels.
WITH sectors(letter, label) AS (
    VALUES ('E', 'Health – General'), ('F', 'Mental Health'), ('G', 'Disease & Disorders'),
           ('H', 'Medical Research'), ('I', 'Crime & Legal'), ('J', 'Employment'),
           ('K', 'Food & Nutrition'), ('L', 'Housing'), ('M', 'Public Safety'),
           ('P', 'Human Services'), ('Q', 'International'), ('T', 'Philanthropy')
)
SELECT ein, lower(trim(name, ' ')) AS name_normalized, left(ntee_code, 1) AS ntee_letter,
       ntee_letter || ' — ' || coalesce(label, ntee_letter) AS facet_label,
       coalesce(ntee_code || ' — ' || label, ntee_code, '') AS detail_label
FROM organizations LEFT JOIN sectors ON letter = left(ntee_code, 1)
