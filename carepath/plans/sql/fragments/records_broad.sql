-- Retained diagnosis records with bare code and code-set flags.
records AS (
  SELECT encounter_num AS visit_id, tval_char AS diag_type, concept_cd AS cim10,
         CASE WHEN instr(concept_cd, ':') > 0 THEN split_part(concept_cd, ':', 2) END AS code,
         start_date AS pmsi_start_date, location_cd
  FROM diagnoses WHERE tval_char IN ('DP', 'DR', 'DAS')
),
flagged AS (
  SELECT *,
    coalesce(code IN ('I80', 'I800', 'I801', 'I802', 'I803', 'O223', 'O871', 'I822', 'I81', 'K751', 'I820', 'G08', 'I676', 'O225', 'O873', 'I808', 'I809', 'I821', 'O222', 'I82', 'I823', 'I828', 'I829', 'O229', 'T828', 'O228', 'G951', 'I26', 'I260', 'I269'), false)::INT AS f_VTE,
    coalesce(code IN ('I26', 'I260', 'I269'), false)::INT AS f_PE,
    coalesce(code IN ('I80', 'I800', 'I801', 'I802', 'I803', 'O223', 'O871', 'I822', 'I81', 'K751', 'I820', 'G08', 'I676', 'O225', 'O873', 'I808', 'I809', 'I821', 'O222', 'I82', 'I823', 'I828', 'I829', 'O229', 'T828', 'O228', 'G951'), false)::INT AS f_DVT,
    coalesce(code IN ('I80', 'I801', 'I802', 'I803', 'O223', 'O871', 'I822', 'I81', 'K751', 'I820', 'G08', 'I676', 'O225', 'O873', 'I808', 'I809', 'I821', 'O222', 'I82', 'I823', 'I828', 'I829', 'O229', 'T828', 'O228', 'G951'), false)::INT AS f_DVT_without_superficial,
    coalesce(code IN ('I80', 'I800', 'I801', 'I802', 'I803', 'O223', 'O871', 'I822'), false)::INT AS f_DVT_lower_limb,
    coalesce(code IN ('I80', 'I801', 'I802', 'I803', 'O223', 'O871', 'I822'), false)::INT AS f_DVT_lower_limb_without_superficial,
    coalesce(code IN ('I808', 'I809', 'I821', 'O222', 'I82', 'I823', 'I828', 'I829', 'O229', 'T828', 'O228'), false)::INT AS f_DVT_nonspecific_location,
    coalesce(code IN ('I81', 'K751', 'I820'), false)::INT AS f_DVT_portal_vein,
    coalesce(code IN ('G08', 'I676', 'O225', 'O873'), false)::INT AS f_DVT_cerebral,
    coalesce(code LIKE 'C%' OR code LIKE 'D0%' OR code LIKE 'D37%' OR code LIKE 'D38%' OR code LIKE 'D39%' OR code LIKE 'D4%', false)::INT AS f_cancer
  FROM records
)