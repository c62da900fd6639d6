SELECT encounter_num AS visit_id, concept_cd,
       CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS code, location_cd,
       CASE WHEN instr(location_cd, ':') > 0 THEN split_part(location_cd, ':', 2) END AS unit
FROM diagnoses
