-- The pathway table: one row per cohort stay.
target_stays AS (SELECT visit_id FROM cohort),
{{located}},
{{emergency}},
{{movements}},
cohort_mv AS (SELECT * FROM located_mv WHERE visit_id IN (SELECT visit_id FROM cohort)),
steps AS (
  SELECT visit_id, list(category ORDER BY visit_detail_start_date ASC NULLS FIRST, visit_detail_id ASC) AS steps
  FROM cohort_mv GROUP BY visit_id
),
last_act AS (
  SELECT visit_id, activity AS final_activity FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY visit_detail_start_date DESC NULLS LAST,
                                 visit_detail_id DESC) AS rn
    FROM cohort_mv) WHERE rn = 1
),
stays AS (
  SELECT c.visit_id, c.patient_id,
         {{labels:c.f_}} AS labels_any,
         {{labels:e.e_}} AS labels_emergency,
         {{labels:ef.ef_}} AS labels_emergency_first,
         c.f_cancer AS visit_cancer, v.type_visite, v.mode_entree, v.mode_sortie, v.length_of_stay,
         v.age_visit_in_years_num AS age, p.sex_cd AS gender, p.vital_status_cd AS vital_status,
         la.final_activity, coalesce(st.steps, [NULL::VARCHAR]) AS steps
  FROM cohort c
  JOIN eligible v ON v.encounter_num = c.visit_id
  LEFT JOIN patients p ON p.patient_num = v.patient_num
  LEFT JOIN em_flags e ON e.visit_id = c.visit_id
  LEFT JOIN emf_flags ef ON ef.visit_id = c.visit_id
  LEFT JOIN steps st ON st.visit_id = c.visit_id
  LEFT JOIN last_act la ON la.visit_id = c.visit_id
)