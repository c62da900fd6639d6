WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}},
ranked AS (
  SELECT visit_id, (row_number() OVER (PARTITION BY visit_id ORDER BY visit_detail_start_date ASC NULLS FIRST,
                                       visit_detail_id, category NULLS FIRST))::INT AS step, visit_detail_id, category
  FROM cohort_mv
)
SELECT * FROM ranked
UNION ALL
SELECT visit_id, 1, NULL, NULL FROM cohort WHERE visit_id NOT IN (SELECT visit_id FROM cohort_mv)
