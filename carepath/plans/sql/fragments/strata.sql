-- Destination strata of the flagship population, and their label members.
second AS (
  SELECT visit_id, CASE path0[2] WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' ELSE path0[2] END AS s2 FROM closed_paths
),
strata AS (
  SELECT visit_id, 'EMERGENCY' AS stratum FROM second
  UNION ALL
  SELECT visit_id, s2 FROM second
  WHERE s2 IN ('INTERNAL MEDICINE', 'CARDIOVASCULAR', 'INTENSIVE CARE', 'HOME', 'GASTROENTEROLOGY',
               'PULMONOLOGY', 'GERIATRICS', 'SURGERY')
),
stratified AS (SELECT st.stratum, s.* FROM strata st JOIN stays s ON s.visit_id = st.visit_id),
lab(label) AS (VALUES ('VTE'), ('PE'), ('DVT_lower_limb'), ('DVT_other_location')),
grid AS (SELECT DISTINCT st.stratum, lab.label FROM strata st, lab),
smembers AS (
  SELECT g.stratum, g.label, x.visit_id, x.visit_cancer, x.length_of_stay
  FROM grid g LEFT JOIN stratified x ON x.stratum = g.stratum AND list_contains(x.labels_emergency, g.label)
)
