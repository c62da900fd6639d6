-- Unit dimension: directory stacked by level, classified, overridden, appended.
stacked AS (
  SELECT cd_uf AS cd_ufr, dt_deb_uf AS start_validity_date, dt_fin_uf AS end_validity_date,
         uf_lib_cc9 AS department, cd_champ_pmsi AS activity FROM unit_directory
  UNION ALL
  SELECT cd_us, dt_deb_us, dt_fin_us, uf_lib_cc9, cd_champ_pmsi FROM unit_directory
),
filled AS (
  SELECT cd_ufr, start_validity_date, end_validity_date,
         CASE WHEN department IS NULL OR department = 'nan' THEN 'NOT SPECIFIED' ELSE department END AS department,
         CASE WHEN activity IS NULL OR activity = 'nan' THEN 'NOT SPECIFIED' ELSE activity END AS activity
  FROM stacked
),
classified AS (
  SELECT f.*, coalesce(d.category, 'NOT SPECIFIED') AS category,
         coalesce(d.sub_category, 'NOT SPECIFIED') AS sub_category
  FROM filled f LEFT JOIN department_category d ON f.department = d.department
),
padded AS (
  SELECT CASE WHEN length(cd_ufr) IN (4, 5) THEN lpad(cd_ufr, 6, '0') ELSE cd_ufr END AS cd_ufr,
         category, sub_category
  FROM unit_overrides
),
overridden AS (
  SELECT DISTINCT c.cd_ufr, c.start_validity_date, c.end_validity_date, c.department, c.activity,
         coalesce(o.ov_category, c.category) AS category, c.sub_category
  FROM classified c LEFT JOIN (SELECT DISTINCT cd_ufr, category AS ov_category FROM padded) o
    ON c.cd_ufr = o.cd_ufr
),
appended AS (
  SELECT DISTINCT p.cd_ufr, NULL::DATE AS start_validity_date, NULL::DATE AS end_validity_date,
         'nan' AS department,
         CASE WHEN p.category = 'NOT SPECIFIED' THEN 'NOT SPECIFIED' ELSE 'MCO' END AS activity,
         p.category, 'NOT SPECIFIED' AS sub_category
  FROM padded p
  WHERE NOT EXISTS (SELECT 1 FROM stacked s WHERE s.cd_ufr = p.cd_ufr)
),
dim AS (
  SELECT DISTINCT cd_ufr, start_validity_date, end_validity_date, department,
         CASE WHEN category = 'REHABILITATION' THEN 'SSR' ELSE activity END AS activity,
         CASE WHEN category = 'SSR' THEN 'REHABILITATION' ELSE category END AS category,
         sub_category
  FROM (SELECT * FROM overridden UNION ALL SELECT * FROM appended)
)