WITH {{dimension}},
numbered AS (
  SELECT 'visits' AS table_name, encounter_num, patient_num, start_date, NULL AS code, NULL AS place, row_number() OVER (
    PARTITION BY encounter_num, patient_num, sourcesystem_cd, type_visite, mode_entree, mode_sortie, length_of_stay, start_date, age_visit_in_years_num) AS copy
  FROM visits
  UNION ALL
  SELECT 'movements', encounter_num, NULL, start_date, NULL, concept_cd, row_number() OVER (
    PARTITION BY instance_num, encounter_num, start_date, concept_cd) FROM movements
  UNION ALL
  SELECT 'diagnoses', encounter_num, NULL, start_date, concept_cd, location_cd, row_number() OVER (
    PARTITION BY encounter_num, sourcesystem_cd, tval_char, concept_cd, start_date, location_cd) FROM diagnoses
  UNION ALL
  SELECT 'procedures', encounter_num, NULL, start_date, concept_cd, location_cd, row_number() OVER (
    PARTITION BY encounter_num, sourcesystem_cd, tval_char, concept_cd, start_date, location_cd) FROM procedures
),
checked AS (
  SELECT table_name, list_filter([
    CASE WHEN copy > 1 THEN 'repeated row' END,
    CASE WHEN start_date IS NULL THEN 'no time' END,
    CASE WHEN table_name = 'visits' AND patient_num NOT IN (SELECT patient_num FROM patients) THEN 'unknown patient' END,
    CASE WHEN table_name <> 'visits' AND encounter_num NOT IN (SELECT encounter_num FROM visits) THEN 'unknown stay' END,
    CASE WHEN table_name <> 'visits' AND (place IS NULL OR instr(place, ':') = 0) THEN 'no unit' END,
    CASE WHEN instr(place, ':') > 0 AND split_part(place, ':', 2) NOT IN (SELECT cd_ufr FROM dim WHERE cd_ufr IS NOT NULL) THEN 'unknown unit' END,
    CASE WHEN instr(code, ':') = 0 THEN 'malformed code' END], lambda x: x IS NOT NULL) AS problems
  FROM numbered
),
listed AS (
  SELECT t.table_name, p.problem FROM (SELECT unnest(['visits', 'movements', 'diagnoses', 'procedures']) AS table_name) t,
    (SELECT unnest(['repeated row', 'no time', 'unknown patient', 'unknown stay', 'no unit', 'unknown unit', 'malformed code', 'any']) AS problem) p
  WHERE CASE p.problem WHEN 'unknown patient' THEN t.table_name = 'visits' WHEN 'malformed code' THEN t.table_name IN ('diagnoses', 'procedures')
        WHEN 'unknown stay' THEN t.table_name <> 'visits' WHEN 'no unit' THEN t.table_name <> 'visits' WHEN 'unknown unit' THEN t.table_name <> 'visits' ELSE true END
)
SELECT l.table_name, l.problem, count(*) FILTER (CASE WHEN l.problem = 'any' THEN len(c.problems) > 0 ELSE list_contains(c.problems, l.problem) END) AS records
FROM listed l JOIN checked c USING (table_name) GROUP BY ALL
