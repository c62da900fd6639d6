WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}, {{strata}}
SELECT stratum, label, count(visit_id)::BIGINT AS n, coalesce(count_if(visit_cancer = 1), 0)::BIGINT AS n_cancer
FROM smembers GROUP BY stratum, label
