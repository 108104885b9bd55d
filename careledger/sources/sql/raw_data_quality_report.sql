WITH order_checks AS (
    SELECT order_id ISNULL AS null_id,
           count(order_id) OVER (PARTITION BY order_id) > 1 AS repeated_id,
           order_net_revenue ISNULL AS null_amount,
           ifnull(order_currency NOT IN ('EUR', 'CHF'), true) AS other_currency,
           days_to_payment < 0 AS paid_before_order
    FROM $int_orders
), invoice_checks AS (
    SELECT order_id ISNULL AS null_order,
           count(invoice_sk) OVER (PARTITION BY invoice_sk) > 1 AS repeated_key,
           invoice_net_revenue ISNULL AS null_amount,
           ifnull(invoice_currency NOT IN ('EUR', 'CHF'), true) AS other_currency,
           i.order_id NOTNULL AND NOT EXISTS (FROM shop_orders AS o WHERE o.order_id = i.order_id) AS unknown_order
    FROM $int_invoices AS i
), consultation_checks AS (
    SELECT consultation_id ISNULL AS null_id,
           count(consultation_id) OVER (PARTITION BY consultation_id) > 1 AS repeated_id,
           has_linked_order AND NOT EXISTS (FROM shop_orders AS o WHERE o.order_id = c.order_id) AS unknown_order,
           status_category = 'unknown' AS unknown_status,
           is_resolved AND resolution_timestamp ISNULL AS done_without_end,
           resolution_timestamp < consultation_timestamp AS ends_before_start
    FROM $int_consultations AS c
), tallies AS (
    SELECT 'shop_orders' AS table_name, count() AS total_rows, count(nullif(COLUMNS(*), false)) FROM order_checks
    UNION ALL BY NAME
    SELECT 'invoices' AS table_name, count() AS total_rows, count(nullif(COLUMNS(*), false)) FROM invoice_checks
    UNION ALL BY NAME
    SELECT 'consultations' AS table_name, count() AS total_rows, count(nullif(COLUMNS(*), false))
    FROM consultation_checks
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows)
