WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id FROM stays
WHERE type_visite = 'I' AND mode_entree = '2-URG' AND list_contains(labels_any, 'PE')
  AND list_contains(labels_emergency, 'PE') AND visit_cancer = 1
