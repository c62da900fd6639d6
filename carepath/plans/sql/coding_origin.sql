WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}
SELECT d.visit_id, d.category, d.sub_category,
       CASE WHEN list_contains(s.labels_emergency, 'VTE') THEN 'Coded in an emergency department'
            WHEN d.d_VTE = 1 THEN 'Coded in the department'
            ELSE 'Coded in an other department' END AS origin
FROM dept d JOIN stays s ON s.visit_id = d.visit_id WHERE list_contains(s.labels_any, 'VTE')
