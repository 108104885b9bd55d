SELECT order_id, invoice_date, invoice_currency, invoice_gross_amount, invoice_refund_amount, invoice_net_revenue,
       invoice_gross_amount_eur, invoice_refund_amount_eur, invoice_net_revenue_eur, total_invoice_events
FROM $int_invoices_aggregated
