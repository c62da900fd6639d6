WITH {{dimension}}
SELECT cd_ufr, NULL::DATE AS start_validity_date, NULL::DATE AS end_validity_date,
       CASE WHEN category = 'NOT SPECIFIED' THEN 'NOT SPECIFIED' ELSE 'MCO' END AS activity,
       category, 'NOT SPECIFIED' AS sub_category
FROM padded
