WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}},
c AS (SELECT label, count(visit_id) AS n, coalesce(count_if(vital_status = 'D'), 0) AS dead FROM members GROUP BY label)
SELECT label, 'Dead' AS status, dead::BIGINT AS n, 100.0 * dead / nullif(n, 0) AS pct FROM c
UNION ALL
SELECT label, 'Alive', (n - dead)::BIGINT, 100.0 * (n - dead) / nullif(n, 0) FROM c
