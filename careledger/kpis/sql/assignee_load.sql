SELECT assignee, consultation_month, count(consultation_id) AS total_load,
       count() FILTER (is_resolved) AS resolved_count, count() FILTER (is_stuck) AS stuck_count,
       resolved_count / nullif(total_load, 0) AS resolution_rate, stuck_count / nullif(total_load, 0) AS stuck_rate,
       quantile_cont(calendar_resolution_hours, 0.5) FILTER (is_resolved) AS median_hours
FROM $int_consultations
GROUP BY assignee, consultation_month
