WITH earned AS (
    SELECT order_id, count() AS listed, min(order_net_revenue_eur) AS net FROM $recognized_orders GROUP BY order_id
), billed AS (
    SELECT order_id, count() AS listed, sum(invoice_net_revenue_eur) AS net FROM $int_invoices GROUP BY order_id
)
SELECT order_id, ifnull(earned.listed, 0) AS order_rows, ifnull(billed.listed, 0) AS invoice_events,
       ifnull(earned.net, 0)::DECIMAL(38, 4) AS order_net_eur, ifnull(billed.net, 0) AS invoice_net_eur,
       order_net_eur - invoice_net_eur AS diff_eur,
       CASE WHEN order_rows = 0 THEN 'invoice_only' WHEN invoice_events = 0 THEN 'order_only'
            WHEN diff_eur = 0 THEN 'match' ELSE 'mismatch' END AS outcome
FROM earned FULL JOIN billed USING (order_id)
WHERE order_id NOTNULL
