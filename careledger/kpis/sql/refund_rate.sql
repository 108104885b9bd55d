SELECT order_revenue_month AS revenue_month, product_name, count() AS order_count,
       count() FILTER (order_refund_amount > 0) AS refunded_orders, refunded_orders / order_count AS order_refund_rate,
       ifnull(sum(order_amount_eur), 0) AS amount_eur, ifnull(sum(order_refund_amount_eur), 0) AS refund_eur,
       refund_eur::DOUBLE / nullif(amount_eur, 0)::DOUBLE AS value_refund_rate
FROM $recognized_orders
GROUP BY order_revenue_month, product_name
