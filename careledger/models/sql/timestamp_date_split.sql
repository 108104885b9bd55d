SELECT order_id, order_timestamp, order_date, order_paid_timestamp, order_paid_date
FROM $int_orders
