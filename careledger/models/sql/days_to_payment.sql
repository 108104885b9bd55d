SELECT order_id, order_date, order_paid_date, days_to_payment
FROM $int_orders
