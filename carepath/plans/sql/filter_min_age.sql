SELECT encounter_num AS visit_id, age_visit_in_years_num AS age FROM visits WHERE age_visit_in_years_num > 18
