WITH {{records_broad}}, {{cohort}}
SELECT visit_id, {{sets:f_}} AS labels, f_cancer AS visit_cancer FROM stay_flags WHERE f_VTE = 1
