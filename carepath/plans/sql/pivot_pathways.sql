WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}
SELECT visit_id, steps, len(steps)::INT AS n_steps, final_activity FROM stays
