SELECT cd_ufr, category, sub_category FROM unit_overrides
