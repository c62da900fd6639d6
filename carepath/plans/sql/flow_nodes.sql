WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}},
nodes AS (
  SELECT DISTINCT step, label FROM (
    SELECT 1 AS step, path[1] AS label FROM paths UNION ALL
    SELECT 2, path[2] FROM paths UNION ALL
    SELECT 3, path[3] FROM paths) WHERE label IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY step, label) - 1)::INT AS node_id, step::INT AS step, label FROM nodes
