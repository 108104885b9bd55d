SELECT order_id, customer_id, product_name,
       order_date AS order_timestamp, timezone('UTC', raw.order_date)::DATE AS order_date,
       order_paid_date AS order_paid_timestamp, timezone('UTC', raw.order_paid_date)::DATE AS order_paid_date,
       user_country, order_currency, order_amount, refund_amount AS order_refund_amount, order_status
FROM shop_orders AS raw
