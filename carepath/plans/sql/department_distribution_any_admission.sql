WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}
SELECT d.category, d.sub_category,
       CASE WHEN list_contains(s.labels_emergency, 'VTE') THEN 'Coded in an emergency department'
            WHEN d.d_VTE = 1 THEN 'Coded in the department'
            ELSE 'Coded in an other department' END AS origin,
       count(*)::BIGINT AS stays
FROM dept d JOIN stays s ON s.visit_id = d.visit_id
WHERE s.type_visite = 'I' AND list_contains(s.labels_any, 'VTE')
  AND d.category IS NOT NULL AND d.category NOT IN ('NOT SPECIFIED', 'PEDIATRICS', 'EMERGENCY')
GROUP BY ALL
