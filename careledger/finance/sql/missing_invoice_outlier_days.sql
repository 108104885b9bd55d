WITH paid AS (
    SELECT order_paid_date AS paid_date,
           NOT EXISTS (FROM invoices AS i WHERE i.order_id = o.order_id AND total_invoice_gross > 0) AS uninvoiced
    FROM $recognized_orders AS o
    WHERE order_id NOTNULL
)
SELECT paid_date, count() AS paid_orders, count() FILTER (uninvoiced) AS uninvoiced_orders,
       uninvoiced_orders / paid_orders AS uninvoiced_share,
       p + 3 * sqrt(p * (1 - p) / paid_orders) AS upper_limit, uninvoiced_share > upper_limit AS is_outlier
FROM (SELECT *, avg(uninvoiced::INT) OVER () AS p FROM paid)
GROUP BY paid_date, p
