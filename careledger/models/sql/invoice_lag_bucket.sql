SELECT order_id, invoice_id, invoice_lag_days, invoice_lag_bucket
FROM $mart_revenue_reconciliation
