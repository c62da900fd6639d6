WITH {{records_broad}}, {{cohort}}
SELECT s.visit_id, m.instance_num AS visit_detail_id, m.start_date AS visit_detail_start_date, m.concept_cd,
       {{sets:s.f_}} AS labels, s.f_cancer AS visit_cancer
FROM stay_flags s LEFT JOIN movements m ON m.encounter_num = s.visit_id WHERE s.f_VTE = 1
