SELECT current_status, count(valid_to) AS ended_periods, count() FILTER (is_current) AS current_periods,
       avg(lasted) AS mean_hours, quantile_cont(lasted, 0.5) AS median_hours, quantile_cont(lasted, 0.9) AS p90_hours
FROM (SELECT *, (epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000 AS lasted FROM $consultation_status_history)
GROUP BY current_status
