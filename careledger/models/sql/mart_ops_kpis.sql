WITH counted AS (
    SELECT * RENAME (order_id AS named_id),
           if(has_linked_order, count(consultation_id) OVER (PARTITION BY order_id), NULL) AS order_consultation_count
    FROM $int_consultations
)
SELECT consultation_id, counted.customer_id, consultation_timestamp, consultation_date, consultation_month,
       assignee, consultation_type, lifecycle_stage, resolution_timestamp, resolution_date, current_status,
       status_category, is_resolved, is_stuck, is_closed_unresolved, is_sla_breached, has_linked_order,
       calendar_resolution_hours, sla_bucket, order_consultation_count,
       order_consultation_count >= 3 AS is_repeat_contact_order,
       order_id, product_name, order_status, order_date, order_revenue_date, order_revenue_month, days_to_payment,
       days_to_payment_bucket, is_recognized_revenue, order_amount_eur, order_net_revenue_eur, order_refund_amount_eur
FROM counted LEFT JOIN $int_orders ON named_id = order_id
