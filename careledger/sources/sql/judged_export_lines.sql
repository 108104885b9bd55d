-- Every archived line with its fields as text and its verdict.
-- A layout has one letter per field: s for text, t for a timestamp, d for a date, m for money.
WITH lines AS (
    SELECT 'orders' AS entity, 'sssttssmms' AS layout, * FROM orders_csv
    UNION ALL SELECT 'invoices', 'ssddmsms', * FROM invoices_csv
    UNION ALL SELECT 'consultations', 'sssttsss', * FROM consultations_csv
), cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '') FOR x IN written] AS field
    FROM lines
)
SELECT entity, file_name, line_no, field,
       line = CASE entity
           WHEN 'orders' THEN 'order_id,customer_id,product_name,order_date,order_paid_date,user_country,'
               || 'order_currency,order_amount,refund_amount,order_status'
           WHEN 'invoices' THEN 'invoice_id,order_id,invoice_date,refund_date,total_invoice_gross,'
               || 'invoice_currency,refund_amount,invoice_status'
           ELSE 'consultation_id,customer_id,order_id,consultation_date,resolution_time,assignee,'
               || 'consultation_type,current_status'
       END AS is_header,
       CASE
           WHEN line = '' OR is_header THEN 'skipped'
           WHEN array_to_string(written, ',') IS DISTINCT FROM line THEN 'bad_quote'
           WHEN len(field) <> len(layout) THEN 'bad_width'
           WHEN list_contains([
               field[i] ISNULL OR CASE layout[i]
                   WHEN 't' THEN regexp_full_match(field[i], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                       AND ifnull(try_cast(field[i][:10] AS DATE) >= DATE '0001-01-01', false)
                   WHEN 'd' THEN regexp_full_match(field[i], '\d{4}-\d\d-\d\d')
                       AND ifnull(try_cast(field[i] AS DATE) >= DATE '0001-01-01', false)
                   WHEN 'm' THEN regexp_full_match(field[i], '-?\d{1,16}(\.\d{1,2})?')
                   ELSE true
               END FOR i IN generate_series(1, len(layout))], false) THEN 'bad_value'
           ELSE 'accepted'
       END AS verdict
FROM cut
