-- Inpatient cohort stays, when they end, and the patient's next hospitalization.
index_stays AS (
  SELECT e.encounter_num AS visit_id, e.patient_num AS patient_id, e.start_date, e.mode_sortie,
         CASE WHEN isfinite(e.length_of_stay) AND e.length_of_stay >= 0
              THEN e.start_date + to_microseconds(round(e.length_of_stay * 86400000000)::BIGINT) END AS ended
  FROM eligible e JOIN cohort c ON c.visit_id = e.encounter_num WHERE e.type_visite = 'I'
),
candidates AS (
  SELECT i.*, n.encounter_num AS next_visit_id, n.start_date AS next_start,
         row_number() OVER (PARTITION BY i.visit_id ORDER BY n.start_date, n.encounter_num) AS nth
  FROM index_stays i LEFT JOIN visits n ON n.patient_num = i.patient_id AND n.encounter_num <> i.visit_id AND n.type_visite = 'I'
       AND n.start_date > i.start_date AND n.start_date >= i.ended
),
followed AS (SELECT * EXCLUDE (nth) FROM candidates WHERE nth = 1)
