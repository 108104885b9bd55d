SELECT grouping(order_month) = 1 AS is_total, order_month,
       count() FILTER (order_status = 'paid') AS paid_orders, count(order_id) AS total_orders,
       paid_orders / nullif(total_orders, 0) AS rate
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM $stg_orders)
GROUP BY ROLLUP (order_month)
