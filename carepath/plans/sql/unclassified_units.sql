WITH {{records_broad}}, {{cohort}}, {{dimension}},
units AS (SELECT cd_ufr, bool_or(category <> 'NOT SPECIFIED') AS classified FROM dim GROUP BY cd_ufr),
coded AS (
  SELECT DISTINCT f.visit_id, f.location_cd, split_part(f.location_cd, ':', 2) AS cd_ufr FROM flagged f
  WHERE f.f_VTE = 1 AND instr(f.location_cd, ':') > 0
)
SELECT r.location_cd, r.cd_ufr, (SELECT min(name_char) FROM concepts c WHERE c.concept_cd = r.location_cd) AS location_name,
       CASE WHEN u.cd_ufr IS NOT NULL THEN 'NOT SPECIFIED' END AS category, e.mode_entree, e.type_visite, count(*) AS number_of_stays,
       count(*) / (SELECT count(*) FROM cohort) AS percentage
FROM coded r JOIN cohort k USING (visit_id) JOIN eligible e ON e.encounter_num = r.visit_id LEFT JOIN units u ON u.cd_ufr = r.cd_ufr
WHERE NOT coalesce(u.classified, false)
GROUP BY r.location_cd, r.cd_ufr, u.cd_ufr, e.mode_entree, e.type_visite
