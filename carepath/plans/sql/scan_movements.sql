SELECT instance_num AS visit_detail_id, encounter_num AS visit_id, start_date AS visit_detail_start_date, concept_cd
FROM movements
