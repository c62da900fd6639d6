-- Emergency flags per target stay: any record coded in EMERGENCY, and the first record.
first_rec AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY pmsi_start_date ASC NULLS FIRST,
                                 unit ASC NULLS LAST, code ASC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM located) WHERE rn = 1
),
em_flags AS (
  SELECT t.visit_id,
         coalesce(max(l.in_em * l.f_VTE), 0) AS e_VTE,
         coalesce(max(l.in_em * l.f_PE), 0) AS e_PE,
         coalesce(max(l.in_em * l.f_DVT), 0) AS e_DVT,
         coalesce(max(l.in_em * l.f_DVT_without_superficial), 0) AS e_DVT_without_superficial,
         coalesce(max(l.in_em * l.f_DVT_lower_limb), 0) AS e_DVT_lower_limb,
         coalesce(max(l.in_em * l.f_DVT_lower_limb_without_superficial), 0) AS e_DVT_lower_limb_without_superficial,
         coalesce(max(l.in_em * l.f_DVT_nonspecific_location), 0) AS e_DVT_nonspecific_location,
         coalesce(max(l.in_em * l.f_DVT_portal_vein), 0) AS e_DVT_portal_vein,
         coalesce(max(l.in_em * l.f_DVT_cerebral), 0) AS e_DVT_cerebral
  FROM target_stays t LEFT JOIN located l ON l.visit_id = t.visit_id GROUP BY t.visit_id
),
emf_flags AS (
  SELECT t.visit_id,
         coalesce(fr.in_em * fr.f_VTE, 0) AS ef_VTE,
         coalesce(fr.in_em * fr.f_PE, 0) AS ef_PE,
         coalesce(fr.in_em * fr.f_DVT, 0) AS ef_DVT,
         coalesce(fr.in_em * fr.f_DVT_without_superficial, 0) AS ef_DVT_without_superficial,
         coalesce(fr.in_em * fr.f_DVT_lower_limb, 0) AS ef_DVT_lower_limb,
         coalesce(fr.in_em * fr.f_DVT_lower_limb_without_superficial, 0) AS ef_DVT_lower_limb_without_superficial,
         coalesce(fr.in_em * fr.f_DVT_nonspecific_location, 0) AS ef_DVT_nonspecific_location,
         coalesce(fr.in_em * fr.f_DVT_portal_vein, 0) AS ef_DVT_portal_vein,
         coalesce(fr.in_em * fr.f_DVT_cerebral, 0) AS ef_DVT_cerebral
  FROM target_stays t LEFT JOIN first_rec fr ON fr.visit_id = t.visit_id
)