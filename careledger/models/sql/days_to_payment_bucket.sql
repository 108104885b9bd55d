SELECT order_id, days_to_payment, days_to_payment_bucket
FROM $int_orders
