-- Each organization with the trigrams of its name.
SELECT ein, name, state, city, [{{trigrams_of_v}} FOR v IN [name]][1] AS grams FROM organizations
