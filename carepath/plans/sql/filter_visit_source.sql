SELECT encounter_num AS visit_id, patient_num AS patient_id FROM visits WHERE sourcesystem_cd = 'EHR'
