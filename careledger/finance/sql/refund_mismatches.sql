WITH recorded AS (
    SELECT order_id, ifnull(max(order_refund_amount_eur), 0)::DECIMAL(38, 4) AS order_refund_eur
    FROM $int_orders
    WHERE is_recognized_revenue
    GROUP BY order_id
), invoiced AS (
    SELECT order_id, sum(invoice_refund_amount_eur) AS refunded, max(invoice_refund_date) AS last_refund_date
    FROM $int_invoices
    WHERE invoice_refund_amount <> 0
    GROUP BY order_id
)
SELECT order_id, order_refund_eur, ifnull(refunded, 0) AS invoice_refund_eur, last_refund_date,
       order_refund_eur - invoice_refund_eur AS difference_eur,
       CASE WHEN invoice_refund_eur = 0 THEN 'not_invoiced'
            WHEN order_refund_eur = 0 THEN 'not_on_order'
            ELSE 'amounts_differ' END AS cause
FROM recorded LEFT JOIN invoiced USING (order_id)
WHERE order_id NOTNULL AND difference_eur <> 0
