WITH {{records_broad}}
SELECT visit_id, code AS cim10, f_cancer AS cancer FROM flagged
