SELECT grouping(user_country) = 1 AS is_total, user_country,
       count() FILTER (order_status = 'partially_paid') AS partially_paid_orders, count(order_id) AS total_orders,
       partially_paid_orders / nullif(total_orders, 0) AS rate
FROM shop_orders
GROUP BY ROLLUP (user_country)
