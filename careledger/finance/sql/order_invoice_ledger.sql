WITH daily AS (
    SELECT order_id, invoice_revenue_date AS revenue_date, count() AS event_count,
           sum(ifnull(invoice_gross_amount_eur, 0)) AS billed_eur,
           sum(ifnull(invoice_refund_amount_eur, 0)) AS refunded_eur
    FROM $int_invoices
    WHERE order_id NOTNULL AND invoice_revenue_date NOTNULL
    GROUP BY ALL
)
SELECT *, sum(billed_eur - refunded_eur) OVER (PARTITION BY order_id ORDER BY revenue_date) AS balance_eur,
       balance_eur < 0 AS is_over_refunded
FROM daily
