WITH merged_orders AS $merge_order_changes, merged_events AS $merged_invoices, named AS (
    SELECT order_id FROM order_changes UNION SELECT order_id FROM invoice_additions
), bookings AS (
    WITH shop_orders AS (SELECT * FROM merged_orders), invoices AS (SELECT * FROM merged_events)
    SELECT * FROM $monthly_bookings
)
SELECT order_id, sum(if(is_order, net, 0)) AS order_net_eur, sum(if(NOT is_order, -net, 0)) AS invoice_net_eur,
       order_net_eur - invoice_net_eur AS diff_eur
FROM named LEFT JOIN bookings USING (order_id)
WHERE order_id NOTNULL
GROUP BY order_id
