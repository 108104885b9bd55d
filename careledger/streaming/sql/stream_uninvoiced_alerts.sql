WITH payments AS (
    SELECT order_id, timezone('UTC', order_paid_date)::DATE AS paid_date, paid_date + 2 AS deadline_date,
           bool_or(product_name IS NOT DISTINCT FROM 'occ_once') AS is_priority
    FROM order_changes
    WHERE op <> 'delete' AND order_id NOTNULL AND order_paid_date NOTNULL
    GROUP BY order_id, paid_date
)
SELECT * FROM payments AS p
WHERE deadline_date < DATE '2025-08-01'
  AND NOT EXISTS (FROM invoices AS i WHERE i.order_id = p.order_id AND total_invoice_gross > 0)
  AND NOT EXISTS (
      FROM invoice_additions AS i
      WHERE i.order_id = p.order_id AND total_invoice_gross > 0 AND timezone('UTC', received_at)::DATE <= deadline_date
  )
