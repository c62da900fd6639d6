WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}},
flagship AS (
  SELECT * FROM stays
  WHERE type_visite = 'I' AND mode_entree = '2-URG'
    AND list_contains(labels_any, 'VTE') AND list_contains(labels_emergency_first, 'VTE')
), {{anchored}}, {{paths}},
flow_paths AS (SELECT * FROM paths), {{links}}
SELECT step::INT AS step, source, target, stays FROM links
