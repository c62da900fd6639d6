WITH {{dimension}},
m AS (
  SELECT DISTINCT instance_num AS visit_detail_id, encounter_num AS visit_id, start_date AS visit_detail_start_date,
         CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS cd_ufr, concept_cd
  FROM movements
),
located AS (
  SELECT DISTINCT m.*, d.department, d.activity, d.category, d.sub_category, d.cd_ufr IS NOT NULL AS found
  FROM m LEFT JOIN dim d ON d.cd_ufr = m.cd_ufr AND m.visit_detail_start_date IS NOT NULL
    AND (d.start_validity_date IS NULL OR m.visit_detail_start_date >= d.start_validity_date)
    AND (d.end_validity_date IS NULL OR m.visit_detail_start_date < d.end_validity_date)
)
SELECT * EXCLUDE (concept_cd, found), (coalesce(cd_ufr IN (SELECT cd_ufr FROM dim WHERE cd_ufr IS NOT NULL), false))::INT AS unit_known FROM located
