WITH subscriptions AS (
    SELECT DISTINCT order_id, customer_id, order_date
    FROM shop_orders
    WHERE product_name IN ('occ_monthly', 'occ_bimonthly') AND order_date < TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND order_id NOTNULL AND customer_id NOTNULL
), judged AS (
    SELECT least(3, (SELECT count(consultation_id) FROM consultations AS c WHERE c.order_id = s.order_id))::INT
               AS contact_level,
           EXISTS (FROM shop_orders AS o WHERE o.order_id = s.order_id AND refund_amount > 0) AS refunded,
           ifnull(later.order_date > s.order_date + to_hours(90 * 24), true) AS churned
    FROM subscriptions AS s
    ASOF LEFT JOIN shop_orders AS later ON later.customer_id = s.customer_id AND s.order_date < later.order_date
)
SELECT contact_level, count() AS order_count,
       count() FILTER (refunded) AS refunded_orders, count() FILTER (churned) AS churned_orders,
       refunded_orders / order_count AS refund_rate, churned_orders / order_count AS churn_rate
FROM judged
GROUP BY contact_level
