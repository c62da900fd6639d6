SELECT concept_cd AS location_cd, name_char AS location_name FROM concepts
