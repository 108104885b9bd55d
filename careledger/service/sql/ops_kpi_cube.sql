SELECT grouping(consultation_month, lifecycle_stage, product_name)::INT AS rolled_up,
       consultation_month, lifecycle_stage, product_name, count(consultation_id) AS total_consultations,
       count() FILTER (is_resolved) AS resolved_count, count() FILTER (is_stuck) AS stuck_count,
       count() FILTER (is_sla_breached) AS breached_count,
       resolved_count / nullif(total_consultations, 0) AS resolution_rate,
       stuck_count / nullif(total_consultations, 0) AS stuck_rate,
       breached_count / nullif(resolved_count, 0) AS breach_rate,
       quantile_cont(calendar_resolution_hours, 0.5) FILTER (is_resolved) AS median_hours,
       quantile_cont(calendar_resolution_hours, 0.9) FILTER (is_resolved) AS p90_hours
FROM $mart_ops_kpis
GROUP BY CUBE (consultation_month, lifecycle_stage, product_name)
HAVING count() > 0
