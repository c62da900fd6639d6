WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}
SELECT visit_id, CASE WHEN length_of_stay IS NOT NULL AND length_of_stay <= 2
                      THEN [path[1], CASE WHEN path[2] = 'HOME' THEN 'HOME' ELSE 'HOSPIT -48H' END, NULL]
                      ELSE path END AS path
FROM paths
