WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{departments}}, {{distribution}},
sub AS (SELECT sub_category, sum(stays)::BIGINT AS stays FROM dist WHERE category = 'INTERNAL MEDICINE' GROUP BY ALL)
SELECT sub_category, stays, stays / nullif(sum(stays) OVER (), 0) AS share FROM sub
