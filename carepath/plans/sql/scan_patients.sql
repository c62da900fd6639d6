SELECT patient_num AS patient_id, sex_cd AS gender, vital_status_cd AS vital_status FROM patients
