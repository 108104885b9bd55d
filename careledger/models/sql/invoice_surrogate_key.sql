SELECT invoice_id, order_id, invoice_status, invoice_refund_amount, invoice_sk
FROM $int_invoices
