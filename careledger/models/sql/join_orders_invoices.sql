SELECT order_id, ifnull(order_revenue_month, invoice_revenue_month) AS revenue_month,
       customer_id, product_name, order_date, order_paid_date, user_country, order_currency,
       COLUMNS('^order_.*_eur'), order_status,
       invoice_id, invoice_date, invoice_currency, COLUMNS('^invoice_.*_eur'), total_invoice_events
FROM $recognized_orders FULL JOIN $int_invoices_aggregated USING (order_id)
