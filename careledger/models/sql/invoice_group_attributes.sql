SELECT order_id, invoice_date, invoice_currency, invoice_id, invoice_refund_date, invoice_revenue_date,
       invoice_revenue_month
FROM $int_invoices_aggregated
