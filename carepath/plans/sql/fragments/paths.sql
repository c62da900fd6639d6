-- Flow paths of the stays in ``pop`` (column st0 holds the possibly anchored steps).
pooled AS (
  SELECT *, CASE WHEN st0[2] IN ('RHEUMATOLOGY', 'GYNECOLOGY', 'NEPHROLOGY')
                 THEN list_concat(st0[1:1], ['OTHER'], st0[3:]) ELSE st0 END AS st1
  FROM pop
),
closed AS (
  SELECT *,
         list_max(list_filter(list_transform(st1, lambda x, i: CASE WHEN x IS NOT NULL THEN i END),
                              lambda y: y IS NOT NULL)) AS k,
         CASE WHEN final_activity = 'PSY' THEN 'PSY' WHEN final_activity = 'SSR' THEN 'SSR'
              WHEN mode_sortie = '1-DOMI' THEN 'HOME' WHEN mode_sortie = '6-DC' THEN 'DEATH'
              ELSE 'OTHER DISCHARGE' END AS status
  FROM pooled
),
closed_paths AS (
  SELECT *, CASE WHEN k IS NULL THEN ['OTHER']
                 ELSE list_concat(list_transform(st1[1:k], lambda x: coalesce(x, 'OTHER')), [status]) END AS path0
  FROM closed
),
paths AS (
  SELECT visit_id, length_of_stay,
         list_transform([path0[1], path0[2],
                         CASE WHEN path0[3] IS NULL OR path0[3] IN ('HOME', 'DEATH', 'SSR', 'PSY', 'OTHER DISCHARGE')
                              THEN path0[3] ELSE 'OTHER DEPARTMENT' END],
                        lambda x: CASE x WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' WHEN 'SSR' THEN 'REHABILITATION'
                                         ELSE x END) AS path
  FROM closed_paths
)
