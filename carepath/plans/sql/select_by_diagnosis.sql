WITH {{records_broad}}, {{cohort}}
SELECT f.visit_id, f.diag_type, f.code AS cim10, f.pmsi_start_date, f.location_cd, {{sets:s.f_}} AS stay_labels,
       s.f_cancer AS visit_cancer
FROM flagged f JOIN stay_flags s ON s.visit_id = f.visit_id WHERE s.f_VTE = 1
