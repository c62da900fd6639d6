WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id,
       CASE WHEN final_activity = 'PSY' THEN 'PSY' WHEN final_activity = 'SSR' THEN 'SSR'
            WHEN mode_sortie = '1-DOMI' THEN 'HOME' WHEN mode_sortie = '6-DC' THEN 'DEATH'
            ELSE 'OTHER DISCHARGE' END AS status
FROM stays
