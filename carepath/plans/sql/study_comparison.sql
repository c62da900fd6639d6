WITH b AS (WITH {{records_broad}}, {{cohort}} SELECT visit_id, {{labels:f_}} AS labels FROM cohort),
n AS (WITH {{records_narrow}}, {{cohort}} SELECT visit_id, {{labels:f_}} AS labels FROM cohort),
lab(label) AS (VALUES ('VTE'), ('PE'), ('DVT'), ('DVT_without_superficial'), ('DVT_lower_limb'),
                      ('DVT_lower_limb_without_superficial'), ('DVT_nonspecific_location'), ('DVT_portal_vein'),
                      ('DVT_cerebral'), ('DVT_other_location'))
SELECT lab.label,
       (SELECT count(*) FROM b WHERE list_contains(b.labels, lab.label))::BIGINT AS broad,
       (SELECT count(*) FROM n WHERE list_contains(n.labels, lab.label))::BIGINT AS narrow,
       (SELECT count(*) FROM b JOIN n ON n.visit_id = b.visit_id
         WHERE list_contains(b.labels, lab.label) AND list_contains(n.labels, lab.label))::BIGINT AS both
FROM lab
