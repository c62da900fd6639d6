SELECT encounter_num AS visit_id, sourcesystem_cd AS source, tval_char AS diag_type, concept_cd AS cim10,
       start_date AS pmsi_start_date, location_cd
FROM diagnoses
