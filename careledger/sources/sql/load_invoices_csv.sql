SELECT field[1] AS invoice_id, field[2] AS order_id,
       try_cast(field[3] AS DATE) AS invoice_date, try_cast(field[4] AS DATE) AS refund_date,
       try_cast(field[5] AS DECIMAL(18, 2)) AS total_invoice_gross, field[6] AS invoice_currency,
       try_cast(field[7] AS DECIMAL(18, 2)) AS refund_amount, field[8] AS invoice_status
FROM $judged_export_lines
WHERE entity = 'invoices' AND verdict = 'accepted'
