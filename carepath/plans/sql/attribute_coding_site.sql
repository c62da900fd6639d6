WITH {{dimension}}, {{records_broad}}, {{cohort}},
target_stays AS (SELECT visit_id FROM cohort),
{{located}}, {{movements}},
entries AS (
  SELECT visit_id, category, sub_category, min(visit_detail_start_date) AS entry_time
  FROM located_mv GROUP BY visit_id, category, sub_category
),
cand AS (
  SELECT l.visit_id, l.category, l.sub_category, coalesce(en.entry_time, l.pmsi_start_date) AS eff
  FROM located l LEFT JOIN entries en
    ON en.visit_id = l.visit_id AND en.category = l.category AND en.sub_category = l.sub_category
  WHERE l.f_VTE = 1 AND l.category IS NOT NULL AND l.category <> 'NOT SPECIFIED'
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY eff ASC NULLS FIRST, category, sub_category) AS rn
    FROM cand) WHERE rn = 1
)
SELECT c.visit_id, coalesce(f.category, 'NOT SPECIFIED') AS category,
       coalesce(f.sub_category, 'NOT SPECIFIED') AS sub_category, v.type_visite, v.mode_entree
FROM cohort c JOIN eligible v ON v.encounter_num = c.visit_id LEFT JOIN firsts f ON f.visit_id = c.visit_id
