WITH letters AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small
), orphans AS (
    SELECT i.*, EXISTS (FROM shop_orders AS o WHERE o.order_id = i.order_id) AS is_known,
           translate(trim(order_id, ' '), small, upper(small)) AS spelling
    FROM $int_invoices AS i, letters
    WHERE NOT EXISTS (FROM shop_orders AS o WHERE o.order_id = i.order_id AND order_paid_date NOTNULL)
), spellings AS (
    SELECT translate(trim(order_id, ' '), small, upper(small)) AS spelling, min(order_id) AS meant
    FROM shop_orders, letters
    GROUP BY ALL
)
SELECT invoice_id, order_id, invoice_date, invoice_refund_date AS refund_date, invoice_net_revenue_eur AS net_eur,
       CASE WHEN order_id ISNULL THEN 'no_order_id' WHEN is_known THEN 'order_unpaid'
            WHEN meant NOTNULL THEN 'mistyped_id' ELSE 'unknown_order' END AS cause,
       if(cause = 'mistyped_id', meant, NULL) AS suggested_order_id
FROM orphans LEFT JOIN spellings USING (spelling)
