SELECT grouping(lifecycle_stage) = 1 AS is_total, lifecycle_stage,
       count() FILTER (is_resolved) AS resolved_count, count(consultation_id) AS total_consultations,
       resolved_count / nullif(total_consultations, 0) AS rate
FROM $int_consultations
GROUP BY ROLLUP (lifecycle_stage)
