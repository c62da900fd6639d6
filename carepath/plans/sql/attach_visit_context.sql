WITH {{records_broad}}, {{cohort}}
SELECT f.visit_id, f.code AS cim10, f.diag_type, f.pmsi_start_date, e.type_visite, e.mode_entree, e.mode_sortie,
       e.length_of_stay, e.age_visit_in_years_num AS age, p.sex_cd AS gender, p.vital_status_cd AS vital_status
FROM flagged f JOIN stay_flags s ON s.visit_id = f.visit_id AND s.f_VTE = 1
JOIN eligible e ON e.encounter_num = f.visit_id
LEFT JOIN patients p ON p.patient_num = e.patient_num
