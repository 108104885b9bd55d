WITH states AS (
    SELECT order_id, order_currency FROM shop_orders
    UNION SELECT order_id, order_currency FROM order_changes WHERE op <> 'delete'
)
SELECT event_id, order_id, invoice_id, invoice_currency,
       CASE WHEN count(states.order_id) = 0 THEN 'unknown_order'
            WHEN bool_or(order_currency IS NOT DISTINCT FROM invoice_currency) THEN 'passed'
            ELSE 'currency_mismatch' END AS verdict
FROM invoice_additions LEFT JOIN states USING (order_id)
GROUP BY event_id, order_id, invoice_id, invoice_currency
