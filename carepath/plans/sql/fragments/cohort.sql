-- Eligible stays and the cohort: eligible stays with a retained VTE record.
eligible AS (
  SELECT * FROM visits
  WHERE sourcesystem_cd = 'EHR' AND start_date >= TIMESTAMP '2018-01-01 00:00:00'
    AND start_date < TIMESTAMP '2020-01-01 00:00:00' AND age_visit_in_years_num > 18
),
stay_flags AS (
  SELECT visit_id, max(f_VTE) AS f_VTE, max(f_PE) AS f_PE, max(f_DVT) AS f_DVT,
         max(f_DVT_without_superficial) AS f_DVT_without_superficial,
         max(f_DVT_lower_limb) AS f_DVT_lower_limb,
         max(f_DVT_lower_limb_without_superficial) AS f_DVT_lower_limb_without_superficial,
         max(f_DVT_nonspecific_location) AS f_DVT_nonspecific_location,
         max(f_DVT_portal_vein) AS f_DVT_portal_vein, max(f_DVT_cerebral) AS f_DVT_cerebral,
         max(f_cancer) AS f_cancer
  FROM flagged GROUP BY visit_id
),
cohort AS (
  SELECT s.*, e.patient_num AS patient_id FROM stay_flags s JOIN eligible e ON e.encounter_num = s.visit_id
  WHERE s.f_VTE = 1
)