SELECT grouping(consultation_month) = 1 AS is_total, consultation_month, count(taken) AS measured_count,
       quantile_cont(taken, 0.5) AS median_hours, quantile_cont(taken, 0.9) AS p90_hours
FROM (SELECT consultation_month, if(is_resolved, calendar_resolution_hours, NULL) AS taken FROM $int_consultations)
GROUP BY ROLLUP (consultation_month)
