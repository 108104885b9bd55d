SELECT order_id, order_amount, order_refund_amount, order_net_revenue, order_net_revenue_eur
FROM $int_orders
