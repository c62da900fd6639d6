WITH {{dimension}}, {{records_broad}}, {{cohort}},
target_stays AS (SELECT visit_id FROM cohort),
{{located}}, {{movements}},
entries AS (
  SELECT visit_id, category, sub_category, min(visit_detail_start_date) AS entry_time
  FROM located_mv GROUP BY visit_id, category, sub_category
)
SELECT l.visit_id, l.category, l.sub_category, l.pmsi_start_date, en.entry_time,
       coalesce(en.entry_time, l.pmsi_start_date) AS effective_time
FROM located l LEFT JOIN entries en
  ON en.visit_id = l.visit_id AND en.category = l.category AND en.sub_category = l.sub_category
WHERE l.f_VTE = 1 AND l.category IS NOT NULL AND l.category <> 'NOT SPECIFIED'
