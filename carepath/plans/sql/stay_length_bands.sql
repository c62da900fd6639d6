WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{flagship}}, {{anchored}}, {{paths}}, {{strata}},
c AS (SELECT stratum, label, count(visit_id) AS n, coalesce(count_if(length_of_stay < 1), 0) AS a,
             coalesce(count_if(length_of_stay >= 1 AND length_of_stay <= 2), 0) AS b, coalesce(count_if(length_of_stay > 2), 0) AS c
      FROM smembers GROUP BY stratum, label)
SELECT stratum, label, '<24h' AS band, a::BIGINT AS n, 100.0 * a / nullif(n, 0) AS pct FROM c
UNION ALL SELECT stratum, label, '24h-48h', b::BIGINT, 100.0 * b / nullif(n, 0) FROM c
UNION ALL SELECT stratum, label, '>48h', c::BIGINT, 100.0 * c / nullif(n, 0) FROM c
