SELECT encounter_num AS visit_id, type_visite FROM visits WHERE type_visite = 'I'
