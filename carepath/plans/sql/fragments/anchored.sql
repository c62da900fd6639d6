-- Steps with step 1 overwritten by EMERGENCY and a repeated EMERGENCY at step 2 replaced by step 3.
anchored AS (SELECT *, list_concat(['EMERGENCY'], steps[2:]) AS sa FROM flagship),
pop AS (
  SELECT *, CASE WHEN sa[2] = 'EMERGENCY' THEN list_concat(sa[1:1], [sa[3]], sa[3:]) ELSE sa END AS st0
  FROM anchored
)
