WITH resolved AS (
    SELECT resolution_date, calendar_resolution_hours AS taken FROM $int_consultations WHERE is_resolved AND taken NOTNULL
)
SELECT report_date, count() AS resolved_count, count() FILTER (taken <= 72) AS on_time_count,
       on_time_count / resolved_count AS on_time_rate, quantile_cont(taken, 0.9) AS p90_hours
FROM (SELECT DISTINCT resolution_date AS report_date FROM resolved)
JOIN resolved ON resolution_date BETWEEN report_date - 27 AND report_date
GROUP BY report_date
