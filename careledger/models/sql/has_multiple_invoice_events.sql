SELECT order_id, invoice_id, total_invoice_events, has_multiple_invoice_events
FROM $mart_revenue_reconciliation
