SELECT grouping(consultation_type) = 1 AS is_total, consultation_type,
       count() FILTER (is_sla_breached) AS breached_count, count() FILTER (is_resolved) AS resolved_count,
       breached_count / nullif(resolved_count, 0) AS rate
FROM $int_consultations
GROUP BY ROLLUP (consultation_type)
