SELECT order_id, invoice_id, order_net_revenue_eur, invoice_net_revenue_eur, revenue_diff_eur,
       absolute_revenue_diff_eur
FROM $mart_revenue_reconciliation
