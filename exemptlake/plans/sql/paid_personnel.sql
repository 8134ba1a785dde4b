-- The personnel with their lenient total pay and their name as it is compared.
SELECT *, compensation + coalesce(related_comp, 0) + coalesce(other_comp, 0) AS total_comp,
       trim(regexp_replace(lower(person_name), ' +', ' ', 'g'), ' ') AS person
FROM personnel
