SELECT DISTINCT category,
       CASE category WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' WHEN 'SSR' THEN 'REHABILITATION' ELSE category END AS flow_label,
       CASE category WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' WHEN 'GYNECOLOGY' THEN 'OBSTETRICS AND GYNECOLOGY'
                     ELSE category END AS first_coded_label,
       CASE category WHEN ' PNEUMOLOGY' THEN 'PULMONOLOGY' ELSE category END AS report_label
FROM department_category
