WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}},
second AS (
  SELECT visit_id, CASE path0[2] WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' ELSE path0[2] END AS s2 FROM closed_paths
)
SELECT visit_id, 'EMERGENCY' AS stratum FROM second
UNION ALL
SELECT visit_id, s2 FROM second
WHERE s2 IN ('INTERNAL MEDICINE', 'CARDIOVASCULAR', 'INTENSIVE CARE', 'HOME', 'GASTROENTEROLOGY',
             'PULMONOLOGY', 'GERIATRICS', 'SURGERY')
