SELECT invoice_id, order_id, invoice_date, invoice_refund_date, invoice_revenue_date, invoice_revenue_month
FROM $int_invoices
