WITH resolved AS (
    SELECT * FROM consultations WHERE current_status = 'done'
), consultations AS (
    SELECT * FROM resolved
)
SELECT grouping(opened_weekday) = 1 AS is_total, opened_weekday, count() AS measured_count,
       quantile_cont(calendar_hours, 0.5) AS median_calendar_hours,
       quantile_cont(calendar_hours, 0.9) AS p90_calendar_hours,
       quantile_cont(business_hours, 0.5) AS median_business_hours,
       quantile_cont(business_hours, 0.9) AS p90_business_hours
FROM (
    SELECT *, isodow(timezone('Europe/Berlin', consultation_date))::INT AS opened_weekday
    FROM $business_resolution_hours
    WHERE calendar_hours NOTNULL
)
GROUP BY ROLLUP (opened_weekday)
