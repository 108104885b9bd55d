SELECT order_id, invoice_currency, invoice_gross_amount AS total_invoice_gross,
       count(DISTINCT invoice_id) AS invoice_count,
       min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       (max(invoice_gross_amount_eur) * (invoice_count - 1))::DECIMAL(38, 4) AS excess_eur
FROM $int_invoices
WHERE order_id NOTNULL AND invoice_id NOTNULL AND invoice_gross_amount > 0
GROUP BY order_id, invoice_currency, invoice_gross_amount
HAVING invoice_count >= 2
