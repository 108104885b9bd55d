SELECT customer_id, user_country FROM shop_orders GROUP BY ALL
