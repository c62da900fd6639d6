WITH {{records_broad}}, {{dimension}},
coded AS (
  SELECT d.encounter_num AS visit_id, s.study, bool_or(split_part(d.location_cd, ':', 2) IN (SELECT cd_ufr FROM dim WHERE category = 'EMERGENCY')) AS in_emergency
  FROM diagnoses d, (SELECT unnest(['broad', 'narrow']) AS study) s
  WHERE split_part(d.concept_cd, ':', 2) IN (SELECT code FROM flagged WHERE f_VTE = 1) AND d.tval_char IN ('DP', 'DR', 'DAS')
    AND (s.study = 'broad' OR (d.tval_char = 'DP' AND d.sourcesystem_cd = 'CLAIMS'))
  GROUP BY ALL
),
steps AS (
  SELECT s.study, v.encounter_num, v.patient_num, [
    true, v.start_date >= '2018-01-01' AND v.start_date < '2020-01-01', v.age_visit_in_years_num > 18, c.visit_id IS NOT NULL,
    v.sourcesystem_cd = 'EHR', v.type_visite = 'I', v.mode_entree = '2-URG', c.in_emergency] AS met
  FROM visits v CROSS JOIN (SELECT unnest(['broad', 'narrow']) AS study) s LEFT JOIN coded c ON c.visit_id = v.encounter_num AND c.study = s.study
),
counted AS (
  SELECT s.study, n.step, count(*) FILTER (len(list_filter(s.met[1:n.step], lambda x: x)) = n.step) AS stays,
         count(DISTINCT s.patient_num) FILTER (len(list_filter(s.met[1:n.step], lambda x: x)) = n.step) AS patients
  FROM steps s, range(1, 9) n(step) GROUP BY ALL
)
SELECT study, step::INT AS step, (['all stays', 'study period', 'minimum age', 'thromboembolism', 'stay source', 'inpatient', 'emergency admission',
       'coded in emergency'])[step] AS criterion, stays, patients, coalesce(lag(stays) OVER (PARTITION BY study ORDER BY step) - stays, 0) AS removed
FROM counted
