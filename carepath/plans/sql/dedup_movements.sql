WITH mv AS (
  SELECT instance_num AS visit_detail_id, encounter_num AS visit_id, start_date AS visit_detail_start_date,
         CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS cd_ufr
  FROM movements
)
SELECT visit_detail_id, visit_id, cd_ufr, visit_detail_start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id, cd_ufr
                               ORDER BY visit_detail_start_date ASC NULLS LAST, visit_detail_id) AS rn
  FROM mv) WHERE rn = 1
