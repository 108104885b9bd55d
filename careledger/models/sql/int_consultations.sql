-- The category of each status and the stage of each type.
WITH categories (current_status, category) AS (
    VALUES ('done', 'terminal_success'), ('canceled', 'terminal_failure'), ('rejected', 'terminal_failure'),
           ('paymentPending', 'open_payment_blocked'), ('repurchasepaymentpending', 'open_payment_blocked'),
           ('registrationpending', 'open_payment_blocked'), ('waitingfileupload', 'open_waiting_customer'),
           ('waitingCustomerResponse', 'open_waiting_customer'), ('created', 'open_active')
), stages (consultation_type, stage) AS (
    VALUES ('initial', '1_acquisition'), ('imageUpload', '2_intake'), ('checkin', '3_treatment'),
           ('mid2mUpdate', '3_treatment'), ('askYourDoctor', '3_treatment'), ('renewal', '4_renewal'),
           ('repurchase', '5_repurchase'), ('inquiry', '6_support')
), timed AS (
    SELECT *, (epoch_us(resolution_timestamp) - epoch_us(consultation_timestamp)) // 1000000 AS elapsed,
           sign(elapsed) * ((abs(elapsed) + 18) // 36) / 100 AS hours
    FROM $stg_consultations
)
SELECT consultation_id, customer_id, order_id, consultation_timestamp, consultation_date,
       date_trunc('month', consultation_date)::DATE AS consultation_month,
       resolution_timestamp, resolution_date, assignee, consultation_type, current_status,
       order_id NOTNULL AS has_linked_order,
       ifnull(category, 'unknown') AS status_category,
       if(current_status ISNULL, NULL, status_category = 'terminal_success') AS is_resolved,
       if(current_status ISNULL, NULL, status_category = 'terminal_failure') AS is_closed_unresolved,
       if(current_status ISNULL, NULL, starts_with(status_category, 'open_')) AS is_stuck,
       ifnull(stage, '7_other') AS lifecycle_stage,
       hours AS calendar_resolution_hours,
       CASE
           WHEN is_resolved IS FALSE THEN NULL
           WHEN hours <= 24 THEN 'a. same_day'
           WHEN hours <= 72 THEN 'b. within_3d'
           WHEN hours <= 168 THEN 'c. within_week'
           ELSE 'd. over_week'
       END AS sla_bucket,
       is_resolved AND hours > 72 AS is_sla_breached
FROM timed
LEFT JOIN categories USING (current_status)
LEFT JOIN stages USING (consultation_type)
