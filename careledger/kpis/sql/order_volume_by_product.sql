SELECT product_name, count() AS order_count, count() / (SELECT count() FROM shop_orders) AS order_share
FROM shop_orders
GROUP BY product_name
