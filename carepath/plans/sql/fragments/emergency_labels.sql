pop AS (SELECT * FROM stays WHERE type_visite = 'I' AND mode_entree = '2-URG'),
lab(label) AS (VALUES ('VTE'), ('PE'), ('DVT_lower_limb'), ('DVT_other_location')),
members AS (SELECT lab.label, pop.* FROM lab LEFT JOIN pop ON list_contains(pop.labels_emergency, lab.label))
