WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}, {{distribution}}
SELECT 'category' AS level, category, sum(stays)::BIGINT AS stays FROM dist GROUP BY category
UNION ALL
SELECT 'total', NULL, sum(stays)::BIGINT FROM dist
