SELECT v.encounter_num AS visit_id, v.patient_num AS patient_id, p.sex_cd AS gender, p.vital_status_cd AS vital_status
FROM visits v LEFT JOIN patients p ON p.patient_num = v.patient_num
