links AS (
  SELECT step, source, target, count(*)::BIGINT AS stays FROM (
    SELECT 1 AS step, path[1] AS source, path[2] AS target FROM flow_paths
    UNION ALL
    SELECT 2, path[2], path[3] FROM flow_paths)
  WHERE source IS NOT NULL AND target IS NOT NULL
  GROUP BY step, source, target
)
