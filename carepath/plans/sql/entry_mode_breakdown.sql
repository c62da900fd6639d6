WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{inpatient_labels}},
c AS (SELECT label, count(visit_id) AS n, coalesce(count_if(mode_entree = '2-URG'), 0) AS urg FROM members GROUP BY label)
SELECT label, 'Emergency' AS entry, urg::BIGINT AS n, 100.0 * urg / nullif(n, 0) AS pct FROM c
UNION ALL SELECT label, 'Other entry', (n - urg)::BIGINT, 100.0 * (n - urg) / nullif(n, 0) FROM c
