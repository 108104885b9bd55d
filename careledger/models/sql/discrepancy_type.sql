SELECT order_id, invoice_id, order_net_revenue_eur, invoice_net_revenue_eur, order_refund_amount_eur,
       invoice_refund_amount_eur, order_currency, invoice_currency, discrepancy_type
FROM $mart_revenue_reconciliation
