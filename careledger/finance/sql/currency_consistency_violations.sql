SELECT order_id, invoice_id, invoice_date, order_currency, invoice_currency, order_amount, total_invoice_gross,
       invoices.refund_amount AS invoice_refund_amount
FROM invoices JOIN shop_orders USING (order_id)
WHERE order_currency IS DISTINCT FROM invoice_currency
