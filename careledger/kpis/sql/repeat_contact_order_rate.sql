SELECT grouping(product_name) = 1 AS is_total, product_name,
       count() FILTER (order_consultation_count >= 3) AS repeat_orders, count(order_id) AS total_orders,
       repeat_orders / nullif(total_orders, 0) AS rate
FROM shop_orders LEFT JOIN $consultations_per_order USING (order_id)
GROUP BY ROLLUP (product_name)
