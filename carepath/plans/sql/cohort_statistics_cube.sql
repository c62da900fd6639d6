WITH {{records_broad}}, {{cohort}},
labelled AS (SELECT visit_id, unnest({{labels:f_}}) AS label FROM cohort),
stays AS (
  SELECT l.label, CASE WHEN p.sex_cd IN ('M', 'W') THEN p.sex_cd ELSE 'other' END AS gender,
         CASE WHEN e.age_visit_in_years_num < 40 THEN 'under 40' WHEN e.age_visit_in_years_num < 60 THEN '40 to 59'
              WHEN e.age_visit_in_years_num < 80 THEN '60 to 79' ELSE '80 and over' END AS age_band,
         CASE WHEN e.mode_entree = '2-URG' THEN 'Emergency' ELSE 'Other entry' END AS entry, e.mode_sortie, e.length_of_stay
  FROM labelled l JOIN eligible e ON e.encounter_num = l.visit_id LEFT JOIN patients p ON p.patient_num = e.patient_num
  WHERE e.type_visite = 'I' AND l.label IN ('VTE', 'PE', 'DVT_lower_limb', 'DVT_other_location')
),
every AS (
  SELECT label, unnest([gender, 'ALL']) AS gender, age_band, entry, mode_sortie, length_of_stay FROM stays
), every_age AS (SELECT * REPLACE (unnest([age_band, 'ALL']) AS age_band) FROM every
), every_entry AS (SELECT * REPLACE (unnest([entry, 'ALL']) AS entry) FROM every_age)
SELECT label, gender, age_band, entry, CASE WHEN count(*) >= 10 THEN count(*) END AS stays,
       CASE WHEN count(*) >= 10 THEN count(*) FILTER (mode_sortie = '6-DC') END AS deaths,
       CASE WHEN count(*) >= 10 THEN avg(length_of_stay) END AS mean_length
FROM every_entry GROUP BY label, gender, age_band, entry
