WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{inpatient_labels}},
c AS (SELECT label, count(visit_id) AS n, coalesce(count_if(mode_sortie IS NOT NULL), 0) AS avail,
             coalesce(count_if(mode_sortie = '6-DC'), 0) AS death, coalesce(count_if(mode_sortie = '1-DOMI'), 0) AS home
      FROM members GROUP BY label)
SELECT label, 'Available data' AS item, avail::BIGINT AS n, 100.0 * avail / nullif(n, 0) AS pct FROM c
UNION ALL SELECT label, 'Death', death::BIGINT, 100.0 * death / nullif(n, 0) FROM c
UNION ALL SELECT label, 'Home', home::BIGINT, 100.0 * home / nullif(n, 0) FROM c
UNION ALL SELECT label, 'Other discharge', (avail - death - home)::BIGINT,
                 100.0 * (avail - death - home) / nullif(n, 0) FROM c
