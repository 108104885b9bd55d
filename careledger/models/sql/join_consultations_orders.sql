SELECT c.order_id AS linked_order_id, consultation_id,
       product_name, order_status, order_date, order_revenue_date, order_revenue_month, days_to_payment,
       days_to_payment_bucket, is_recognized_revenue, order_amount_eur, order_net_revenue_eur, order_refund_amount_eur,
       o.order_id
FROM consultations AS c LEFT JOIN $int_orders AS o ON o.order_id = c.order_id
