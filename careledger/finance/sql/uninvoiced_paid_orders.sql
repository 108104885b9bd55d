WITH due AS (
    SELECT order_id, customer_id, product_name, order_paid_date AS paid_date, order_paid_date + 2 AS deadline_date,
           (SELECT min(invoice_date) FROM invoices AS i WHERE i.order_id = o.order_id AND total_invoice_gross > 0)
               AS first_invoice_date,
           order_amount_eur, product_name IS NOT DISTINCT FROM 'occ_once' AS is_priority
    FROM $recognized_orders AS o
)
SELECT * FROM due WHERE deadline_date < DATE '2025-07-01' AND (first_invoice_date <= deadline_date) IS NOT TRUE
