WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}}
SELECT label, coalesce(count_if(gender = 'M'), 0)::BIGINT AS men, coalesce(count_if(gender = 'W'), 0)::BIGINT AS women,
       coalesce(count_if(gender = 'M'), 0) / nullif(coalesce(count_if(gender = 'W'), 0), 0) AS ratio
FROM members GROUP BY label
