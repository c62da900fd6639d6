WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}},
pop AS (SELECT *, steps AS st0 FROM stays WHERE type_visite = 'I' AND list_contains(labels_any, 'VTE')),
{{paths}},
flow_paths AS (SELECT * FROM paths), {{links}}
SELECT step::INT AS step, source, target, stays FROM links
