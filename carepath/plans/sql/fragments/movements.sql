-- Located unit passages, one per (stay, unit code).
mv AS (
  SELECT instance_num AS visit_detail_id, encounter_num AS visit_id, start_date AS visit_detail_start_date,
         CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS cd_ufr
  FROM movements
),
mv_dim AS (
  SELECT m.*, d.department, d.activity, d.category, d.sub_category
  FROM mv m LEFT JOIN dim d ON d.cd_ufr = m.cd_ufr
),
located_mv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id, cd_ufr ORDER BY visit_detail_start_date ASC NULLS LAST,
             visit_detail_id, category ASC NULLS LAST, sub_category ASC NULLS LAST, activity ASC NULLS LAST,
             department ASC NULLS LAST) AS rn
    FROM mv_dim) WHERE rn = 1
)