WITH priced AS (
    SELECT *, if(invoice_currency = 'CHF', 1.09, 1.00)::DECIMAL(19, 2) AS rate FROM $stg_invoices
)
SELECT * EXCLUDE (invoice_currency, invoice_refund_amount, invoice_status, invoice_type, rate),
       (invoice_gross_amount * rate)::DECIMAL(22, 4) AS invoice_gross_amount_eur,
       invoice_currency, invoice_refund_amount,
       (invoice_refund_amount * rate)::DECIMAL(22, 4) AS invoice_refund_amount_eur,
       invoice_status, invoice_type,
       ifnull(invoice_refund_date, invoice_date) AS invoice_revenue_date,
       date_trunc('month', invoice_revenue_date)::DATE AS invoice_revenue_month,
       (invoice_gross_amount::DECIMAL(19, 2) - invoice_refund_amount)::DECIMAL(19, 2) AS invoice_net_revenue,
       (invoice_net_revenue * rate)::DECIMAL(23, 4) AS invoice_net_revenue_eur
FROM priced
