WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}, {{distribution}},
bars AS (SELECT category, origin, sum(stays)::BIGINT AS stays FROM dist GROUP BY ALL),
t AS (
  SELECT *, (sum(stays) OVER (PARTITION BY category))::BIGINT AS bar_total, (sum(stays) OVER ())::BIGINT AS grand_total
  FROM bars
),
s AS (SELECT *, stays / nullif(grand_total, 0) AS share, bar_total / nullif(grand_total, 0) AS bar_share FROM t)
SELECT *, max(share) OVER (PARTITION BY category) AS max_share FROM s
