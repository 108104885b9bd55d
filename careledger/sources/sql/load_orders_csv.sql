SELECT field[1] AS order_id, field[2] AS customer_id, field[3] AS product_name,
       timezone('UTC', try_cast(field[4] AS TIMESTAMP)) AS order_date,
       timezone('UTC', try_cast(field[5] AS TIMESTAMP)) AS order_paid_date,
       field[6] AS user_country, field[7] AS order_currency,
       try_cast(field[8] AS DECIMAL(18, 2)) AS order_amount, try_cast(field[9] AS DECIMAL(18, 2)) AS refund_amount,
       field[10] AS order_status
FROM $judged_export_lines
WHERE entity = 'orders' AND verdict = 'accepted'
