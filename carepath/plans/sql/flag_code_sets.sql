WITH {{records_broad}}
SELECT visit_id, code AS cim10, pmsi_start_date, location_cd, {{sets:f_}} AS sets FROM flagged
