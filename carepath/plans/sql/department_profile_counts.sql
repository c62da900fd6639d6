WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}
SELECT d.category, d.sub_category, s.labels_any, s.labels_emergency, s.labels_emergency_first,
       {{labels:d.d_}} AS labels_per_cat, s.mode_entree, s.mode_sortie, s.length_of_stay, s.age, s.gender,
       s.type_visite, count(DISTINCT s.visit_id)::BIGINT AS stays
FROM dept d JOIN stays s ON s.visit_id = d.visit_id
GROUP BY ALL
