SELECT order_id, order_revenue_month AS revenue_month, true AS is_order, ifnull(order_net_revenue_eur, 0) AS net
FROM $recognized_orders
UNION ALL
SELECT order_id, invoice_revenue_month, false, -ifnull(invoice_net_revenue_eur, 0)
FROM $int_invoices
