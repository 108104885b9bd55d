SELECT grouping(week_start) = 1 AS is_total, week_start,
       count() FILTER (is_resolved AND calendar_resolution_hours <= 72) AS on_time_count,
       count() FILTER (is_resolved) AS resolved_count, count(consultation_id) AS total_consultations,
       on_time_count / nullif(total_consultations, 0) AS rate_of_all,
       on_time_count / nullif(resolved_count, 0) AS rate_of_resolved
FROM (SELECT *, date_trunc('week', consultation_date)::DATE AS week_start FROM $int_consultations)
GROUP BY ROLLUP (week_start)
