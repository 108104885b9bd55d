WITH resolved AS (SELECT * FROM consultations WHERE current_status = 'done'), timed AS (
    WITH consultations AS (SELECT * FROM resolved)
    SELECT *, date_trunc('month', consultation_date)::DATE AS consultation_month FROM $business_resolution_hours
)
SELECT grouping(consultation_month) = 1 AS is_total, consultation_month, count() AS resolved_count,
       count() FILTER (business_hours <= 9) AS same_day,
       count() FILTER (business_hours > 9 AND business_hours <= 27) AS within_3d,
       count() FILTER (business_hours > 27 AND business_hours <= 45) AS within_week,
       count() FILTER (business_hours > 45 OR business_hours ISNULL) AS over_week,
       count() FILTER (business_hours > 27) AS breached_count,
       breached_count / nullif(resolved_count, 0) AS breach_rate,
       count() FILTER (calendar_hours > 72 AND business_hours <= 27) AS calendar_only_breaches
FROM timed
GROUP BY ROLLUP (consultation_month)
