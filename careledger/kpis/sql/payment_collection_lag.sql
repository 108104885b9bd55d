SELECT grouping(product_name) = 1 AS is_total, product_name, count(days_to_payment) AS measured_orders,
       quantile_cont(days_to_payment::DOUBLE, 0.5) AS median_days,
       quantile_cont(days_to_payment::DOUBLE, 0.9) AS p90_days
FROM $int_orders
GROUP BY ROLLUP (product_name)
