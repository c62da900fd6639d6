SELECT encounter_num AS visit_id, patient_num AS patient_id, start_date AS visit_start_date FROM visits
WHERE start_date >= TIMESTAMP '2018-01-01 00:00:00' AND start_date < TIMESTAMP '2020-01-01 00:00:00'
