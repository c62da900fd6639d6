WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}}
SELECT label, 'age' AS measure, quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50,
       quantile_cont(age, 0.75) AS q75
FROM members GROUP BY label
UNION ALL
SELECT label, 'length_of_stay', quantile_cont(length_of_stay, 0.25), quantile_cont(length_of_stay, 0.5),
       quantile_cont(length_of_stay, 0.75)
FROM members GROUP BY label
