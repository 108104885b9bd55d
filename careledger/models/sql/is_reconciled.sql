SELECT order_id, invoice_id, order_net_revenue_eur, invoice_net_revenue_eur, is_reconciled
FROM $mart_revenue_reconciliation
