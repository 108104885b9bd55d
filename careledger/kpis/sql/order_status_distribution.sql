SELECT if(order_status IN ('paid', 'partially_paid'), order_status, 'other') AS status_group,
       count() AS order_count, count() / (SELECT count() FROM shop_orders) AS order_share
FROM shop_orders
GROUP BY status_group
