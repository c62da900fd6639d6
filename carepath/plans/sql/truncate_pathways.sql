WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}
SELECT visit_id, [path0[1], path0[2],
                  CASE WHEN path0[3] IS NULL OR path0[3] IN ('HOME', 'DEATH', 'SSR', 'PSY', 'OTHER DISCHARGE')
                       THEN path0[3] ELSE 'OTHER DEPARTMENT' END] AS path
FROM closed_paths
