WITH {{dimension}}, {{records_broad}}, {{cohort}},
target_stays AS (SELECT visit_id FROM stay_flags WHERE f_VTE = 1),
{{located}}, {{emergency}}
SELECT e.visit_id, {{sets:e.e_}} AS labels_emergency, {{sets:ef.ef_}} AS labels_emergency_first
FROM em_flags e JOIN emf_flags ef ON ef.visit_id = e.visit_id
