WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}},
c AS (SELECT label, count(visit_id) AS n, coalesce(count_if(mode_sortie = '6-DC'), 0) AS death,
             coalesce(count_if(mode_sortie = '1-DOMI'), 0) AS home FROM members GROUP BY label)
SELECT label, 'Death' AS discharge, death::BIGINT AS n, 100.0 * death / nullif(n, 0) AS pct FROM c
UNION ALL SELECT label, 'Home', home::BIGINT, 100.0 * home / nullif(n, 0) FROM c
UNION ALL SELECT label, 'Other discharge', (n - death - home)::BIGINT, 100.0 * (n - death - home) / nullif(n, 0) FROM c
