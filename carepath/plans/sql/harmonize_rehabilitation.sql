WITH {{dimension}}
SELECT cd_ufr, start_validity_date, end_validity_date, department,
       CASE WHEN category = 'REHABILITATION' THEN 'SSR' ELSE activity END AS activity,
       CASE WHEN category = 'SSR' THEN 'REHABILITATION' ELSE category END AS category, sub_category
FROM classified
