WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}}
SELECT label, count(visit_id)::BIGINT AS n FROM members GROUP BY label
