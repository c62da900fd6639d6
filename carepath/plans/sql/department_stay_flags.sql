WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}
SELECT visit_id, category, sub_category, {{sets:d_}} AS labels_per_cat FROM dept
