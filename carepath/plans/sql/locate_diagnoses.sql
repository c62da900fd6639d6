WITH {{dimension}},
r AS (
  SELECT encounter_num AS visit_id, CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS cim10, start_date AS pmsi_start_date, location_cd,
         CASE WHEN instr(location_cd, ':') > 0 THEN split_part(location_cd, ':', 2) END AS cd_ufr
  FROM diagnoses WHERE tval_char IN ('DP', 'DR', 'DAS')
)
SELECT r.visit_id, r.cim10, r.pmsi_start_date, c.name_char AS location_name, r.cd_ufr, d.department, d.activity,
       d.category, d.sub_category
FROM r LEFT JOIN concepts c ON c.concept_cd = r.location_cd LEFT JOIN dim d ON d.cd_ufr = r.cd_ufr
