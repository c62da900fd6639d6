WITH {{dimension}}, {{movements}}
SELECT visit_id, category, sub_category, min(visit_detail_start_date) AS entry_time
FROM located_mv GROUP BY visit_id, category, sub_category
