WITH {{records_broad}}, {{cohort}}
SELECT visit_id, patient_id, {{sets:f_}} AS labels, f_cancer AS visit_cancer FROM cohort
