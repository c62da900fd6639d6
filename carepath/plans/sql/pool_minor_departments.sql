WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}
SELECT visit_id, st1 AS steps FROM pooled
