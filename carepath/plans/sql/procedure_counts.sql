WITH {{records_broad}}, {{cohort}}, {{dimension}},
p AS (SELECT DISTINCT * FROM procedures WHERE encounter_num IN (SELECT visit_id FROM cohort)),
departments AS (SELECT DISTINCT cd_ufr, category, sub_category FROM dim)
SELECT p.encounter_num AS visit_id, d.category, d.sub_category, count(*) AS procedures, count(DISTINCT p.concept_cd) AS distinct_codes
FROM p LEFT JOIN departments d ON instr(p.location_cd, ':') > 0 AND d.cd_ufr = split_part(p.location_cd, ':', 2)
GROUP BY ALL
