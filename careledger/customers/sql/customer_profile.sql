WITH buying AS (
    SELECT customer_id,
           first(user_country ORDER BY order_timestamp DESC NULLS LAST, user_country DESC)
               FILTER (user_country NOTNULL) AS country,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date, count(DISTINCT order_id) AS placed,
           sum(order_net_revenue_eur) FILTER (is_recognized_revenue) AS net
    FROM $int_orders
    GROUP BY customer_id
), contact AS (
    SELECT customer_id, count(DISTINCT consultation_id) AS opened,
           count(DISTINCT consultation_id) FILTER (is_stuck) AS stuck
    FROM $int_consultations
    GROUP BY customer_id
)
SELECT customer_id, country AS user_country, first_order_date, last_order_date, ifnull(placed, 0) AS order_count,
       ifnull(net, 0) AS net_revenue_eur, ifnull(opened, 0) AS consultation_count, ifnull(stuck, 0) AS stuck_count
FROM buying FULL JOIN contact USING (customer_id)
WHERE customer_id NOTNULL
