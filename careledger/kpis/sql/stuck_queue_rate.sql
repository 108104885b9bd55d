SELECT grouping(consultation_month) = 1 AS is_total, consultation_month,
       count() FILTER (is_stuck) AS stuck_count, count(consultation_id) AS total_consultations,
       stuck_count / nullif(total_consultations, 0) AS rate
FROM $int_consultations
GROUP BY ROLLUP (consultation_month)
