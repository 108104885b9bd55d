WITH placed AS (
    SELECT customer_id AS buyer, order_date AS suggested_order_date, max(order_id) AS suggested_order_id
    FROM shop_orders
    WHERE order_id NOTNULL
    GROUP BY customer_id, order_date
)
SELECT consultation_id, customer_id, consultation_date, suggested_order_id, suggested_order_date
FROM (SELECT * FROM consultations WHERE order_id ISNULL)
ASOF LEFT JOIN placed ON customer_id = buyer AND consultation_date >= suggested_order_date
