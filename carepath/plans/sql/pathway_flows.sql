WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}},
flow_paths AS (SELECT * FROM paths), {{links}}
SELECT step::INT AS step, source, target, stays FROM links
