-- Emergency inpatient stay-department pairs with coding origin, unknown and emergency removed.
pairs AS (
  SELECT d.*, s.labels_emergency, s.labels_emergency_first,
         CASE WHEN list_contains(s.labels_emergency, 'VTE') THEN 'Coded in an emergency department'
              WHEN d.d_VTE = 1 THEN 'Coded in the department'
              ELSE 'Coded in an other department' END AS origin,
         CASE WHEN list_contains(s.labels_emergency_first, 'VTE') THEN 'Coded in an emergency department'
              WHEN d.d_VTE = 1 THEN 'Coded in the department'
              ELSE 'Coded in an other department' END AS origin_first
  FROM dept d JOIN stays s ON s.visit_id = d.visit_id
  WHERE s.type_visite = 'I' AND s.mode_entree = '2-URG' AND list_contains(s.labels_any, 'VTE')
    AND d.category IS NOT NULL AND d.category NOT IN ('NOT SPECIFIED', 'PEDIATRICS', 'EMERGENCY')
),
dist AS (SELECT category, sub_category, origin, count(*)::BIGINT AS stays FROM pairs GROUP BY ALL)
