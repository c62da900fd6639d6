WITH {{dimension}}, {{movements}}
SELECT visit_detail_id, visit_id, visit_detail_start_date, department, activity, category, sub_category
FROM located_mv
