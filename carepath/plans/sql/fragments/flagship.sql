flagship AS (
  SELECT * FROM stays
  WHERE type_visite = 'I' AND mode_entree = '2-URG'
    AND list_contains(labels_any, 'VTE') AND list_contains(labels_emergency, 'VTE')
)
