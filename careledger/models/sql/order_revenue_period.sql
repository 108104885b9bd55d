SELECT order_id, order_date, order_paid_date, order_revenue_date, order_revenue_month
FROM $int_orders
