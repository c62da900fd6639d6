WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id, final_activity FROM stays
