WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id, 'any' AS scope, list_contains(labels_any, 'DVT_other_location')::INT AS dvt_other_location FROM stays
UNION ALL
SELECT visit_id, 'emergency', list_contains(labels_emergency, 'DVT_other_location')::INT FROM stays
UNION ALL
SELECT visit_id, 'emergency_first', list_contains(labels_emergency_first, 'DVT_other_location')::INT FROM stays
