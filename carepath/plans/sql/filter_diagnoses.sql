SELECT encounter_num AS visit_id, tval_char AS diag_type, concept_cd AS cim10, start_date AS pmsi_start_date,
       location_cd
FROM diagnoses WHERE tval_char IN ('DP', 'DR', 'DAS')
