-- Retained records of the target stays, located: concept name and unit dimension.
target_records AS (
  SELECT f.*, CASE WHEN instr(f.location_cd, ':') > 0 THEN split_part(f.location_cd, ':', 2) END AS unit
  FROM flagged f WHERE f.visit_id IN (SELECT visit_id FROM target_stays)
),
located AS (
  SELECT r.*, c.name_char AS location_name, d.department, d.activity, d.category, d.sub_category,
         CASE WHEN d.category = 'EMERGENCY' THEN 1 ELSE 0 END AS in_em
  FROM target_records r
  LEFT JOIN concepts c ON c.concept_cd = r.location_cd
  LEFT JOIN dim d ON d.cd_ufr = r.unit
)