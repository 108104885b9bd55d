SELECT order_id, invoice_id, order_date, invoice_date, invoice_lag_days
FROM $mart_revenue_reconciliation
