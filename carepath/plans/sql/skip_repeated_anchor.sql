WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}
SELECT visit_id, st0 AS steps FROM pop
