SELECT invoice_id, order_id, invoice_gross_amount, invoice_refund_amount, invoice_type
FROM $int_invoices
