WITH {{dimension}}, {{records_broad}}, {{cohort}}, {{stays}}, {{emergency_labels}}
SELECT label, 'age' AS measure, count(age)::BIGINT AS n, avg(age) AS mean, stddev_samp(age) AS sd
FROM members GROUP BY label
UNION ALL
SELECT label, 'length_of_stay', count(length_of_stay)::BIGINT, avg(length_of_stay), stddev_samp(length_of_stay)
FROM members GROUP BY label
