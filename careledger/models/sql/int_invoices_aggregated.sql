WITH grouped AS (
    SELECT order_id, invoice_date, invoice_currency,
           max(invoice_id) AS invoice_id,
           max(refund_date) AS invoice_refund_date,
           max(ifnull(refund_date, invoice_date)) AS invoice_revenue_date,
           date_trunc('month', invoice_revenue_date)::DATE AS invoice_revenue_month,
           sum(total_invoice_gross) AS invoice_gross_amount,
           sum(refund_amount) AS invoice_refund_amount,
           sum(total_invoice_gross::DECIMAL(19, 2) - refund_amount) AS invoice_net_revenue,
           if(invoice_currency = 'CHF', 1.09, 1.00) AS rate,
           count() AS total_invoice_events
    FROM invoices
    GROUP BY order_id, invoice_date, invoice_currency
)
SELECT * EXCLUDE (rate, total_invoice_events),
       invoice_gross_amount * rate AS invoice_gross_amount_eur,
       invoice_refund_amount * rate AS invoice_refund_amount_eur,
       invoice_net_revenue * rate AS invoice_net_revenue_eur,
       total_invoice_events
FROM grouped
