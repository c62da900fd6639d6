WITH {{records_broad}}, {{cohort}}, {{readmissions}},
labelled AS (SELECT visit_id, unnest({{labels:f_}}) AS label FROM cohort),
latest AS (SELECT max(start_date) AS last FROM visits),
times AS (
  SELECT l.label, (epoch_us(coalesce(f.next_start, t.last)) - epoch_us(f.ended)) // 86400000000 AS day,
         (f.next_visit_id IS NOT NULL)::INT AS event
  FROM followed f JOIN labelled l USING (visit_id), latest t
  WHERE f.ended <= t.last AND f.mode_sortie IS DISTINCT FROM '6-DC' AND l.label IN ('VTE', 'PE', 'DVT_lower_limb', 'DVT_other_location')
),
days AS (
  SELECT label, day, sum(event) AS events, (SELECT count(*) FROM times o WHERE o.label = t.label AND o.day >= t.day) AS at_risk
  FROM times t GROUP BY label, day HAVING sum(event) > 0
)
SELECT label, day::INT AS day, at_risk, events::BIGINT AS events,
       product(1 - events / at_risk) OVER (PARTITION BY label ORDER BY day) AS survival
FROM days
