-- Per cohort stay and coding department (from record locations), the sets coded there.
dept AS (
  SELECT visit_id, category, sub_category, max(f_VTE) AS d_VTE, max(f_PE) AS d_PE, max(f_DVT) AS d_DVT, max(f_DVT_without_superficial) AS d_DVT_without_superficial, max(f_DVT_lower_limb) AS d_DVT_lower_limb, max(f_DVT_lower_limb_without_superficial) AS d_DVT_lower_limb_without_superficial, max(f_DVT_nonspecific_location) AS d_DVT_nonspecific_location, max(f_DVT_portal_vein) AS d_DVT_portal_vein, max(f_DVT_cerebral) AS d_DVT_cerebral
  FROM located GROUP BY visit_id, category, sub_category
)