WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id, 'any' AS scope, list_filter(labels_any, lambda x: x <> 'DVT_other_location') AS labels FROM stays
UNION ALL
SELECT visit_id, 'emergency', list_filter(labels_emergency, lambda x: x <> 'DVT_other_location') FROM stays
UNION ALL
SELECT visit_id, 'emergency_first', list_filter(labels_emergency_first, lambda x: x <> 'DVT_other_location') FROM stays
