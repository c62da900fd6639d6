WITH {{records_broad}}, {{cohort}}, {{readmissions}}
SELECT f.visit_id, f.patient_id, f.next_visit_id,
       (epoch_us(f.next_start) - epoch_us(f.ended)) / 86400000000 AS days_after,
       CASE WHEN f.next_visit_id IS NOT NULL THEN coalesce(s.f_VTE, 0) END AS next_vte
FROM followed f LEFT JOIN stay_flags s ON s.visit_id = f.next_visit_id
