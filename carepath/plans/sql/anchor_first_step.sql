WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}
SELECT visit_id, sa AS steps FROM anchored
