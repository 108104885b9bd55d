SELECT invoice_revenue_date AS revenue_date, invoice_currency, count() AS event_count,
       ifnull(sum(invoice_gross_amount_eur), 0) AS gross_eur, ifnull(sum(invoice_refund_amount_eur), 0) AS refund_eur,
       ifnull(sum(invoice_net_revenue_eur), 0) AS net_eur
FROM $int_invoices
GROUP BY ALL
