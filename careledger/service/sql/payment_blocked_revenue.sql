SELECT product_name, order_status, count() AS order_count, count() FILTER (is_blocked) AS blocked_orders,
       ifnull(sum(order_net_revenue_eur), 0) AS net_eur,
       ifnull(sum(order_net_revenue_eur) FILTER (is_blocked), 0) AS blocked_net_eur,
       blocked_net_eur::DOUBLE / nullif(net_eur, 0)::DOUBLE AS blocked_share
FROM (
    SELECT *, order_id IN (SELECT order_id FROM $int_consultations WHERE status_category = 'open_payment_blocked')
                  AS is_blocked
    FROM $int_orders
)
GROUP BY product_name, order_status
