SELECT order_id, order_status, order_paid_date, is_recognized_revenue
FROM $int_orders
