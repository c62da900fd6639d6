SELECT encounter_num AS visit_id, patient_num AS patient_id, sourcesystem_cd AS source, type_visite, mode_entree,
       mode_sortie, length_of_stay, start_date AS visit_start_date, age_visit_in_years_num AS age
FROM visits
