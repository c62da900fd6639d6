WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}
SELECT visit_id, path0 AS path FROM closed_paths
