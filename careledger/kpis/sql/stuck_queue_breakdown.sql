SELECT grouping(lifecycle_stage) = 1 AS is_total, lifecycle_stage, count() FILTER (is_stuck) AS stuck_count,
       count() FILTER (status_category = 'open_payment_blocked') AS payment_blocked,
       count() FILTER (status_category = 'open_waiting_customer') AS waiting_customer,
       payment_blocked / nullif(stuck_count, 0) AS payment_blocked_share,
       waiting_customer / nullif(stuck_count, 0) AS waiting_customer_share
FROM $int_consultations
GROUP BY ROLLUP (lifecycle_stage)
