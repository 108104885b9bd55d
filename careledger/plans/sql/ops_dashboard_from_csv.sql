WITH shop_orders AS $load_orders_csv, consultations AS $load_consultations_csv
SELECT (SELECT count(order_id) FROM shop_orders) AS total_orders,
       (SELECT count(consultation_id) FROM consultations) AS total_consultations,
       (SELECT rate_of_all FROM $on_time_resolution_rate WHERE is_total) AS on_time_rate,
       (SELECT rate FROM $order_completion_rate WHERE is_total) AS order_completion_rate,
       (SELECT rate FROM $partial_payment_rate WHERE is_total) AS partial_payment_rate,
       (SELECT median_days FROM $payment_collection_lag WHERE is_total) AS median_days,
       (SELECT p90_days FROM $payment_collection_lag WHERE is_total) AS p90_days,
       (SELECT rate FROM $consultation_resolution_rate WHERE is_total) AS consultation_resolution_rate,
       (SELECT median_hours FROM $resolution_time_percentiles WHERE is_total) AS median_hours,
       (SELECT p90_hours FROM $resolution_time_percentiles WHERE is_total) AS p90_hours,
       (SELECT rate FROM $sla_breach_rate WHERE is_total) AS sla_breach_rate,
       (SELECT rate FROM $stuck_queue_rate WHERE is_total) AS stuck_queue_rate,
       (SELECT rate FROM $repeat_contact_rate WHERE is_total) AS repeat_contact_rate
