pop AS (SELECT * FROM stays WHERE type_visite = 'I'),
lab(label) AS (VALUES ('VTE'), ('PE'), ('DVT_lower_limb'), ('DVT_portal_vein'), ('DVT_cerebral')),
members AS (SELECT lab.label, pop.* FROM lab LEFT JOIN pop ON list_contains(pop.labels_any, lab.label))
