WITH merged_cases AS $merged_consultations
SELECT assignee, count() AS stuck_count,
       count() FILTER (status_category = 'open_payment_blocked') AS payment_blocked,
       count() FILTER (status_category = 'open_waiting_customer') AS waiting_customer,
       count() FILTER (status_category = 'open_active') AS open_active
FROM (WITH consultations AS (SELECT * FROM merged_cases) SELECT * FROM $int_consultations)
WHERE is_stuck
GROUP BY assignee
