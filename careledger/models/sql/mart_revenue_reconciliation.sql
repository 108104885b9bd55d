SELECT *,
       (ifnull(order_net_revenue_eur, 0) - ifnull(invoice_net_revenue_eur, 0))::DECIMAL(38, 4) AS revenue_diff_eur,
       (invoice_date - order_date)::BIGINT AS invoice_lag_days,
       CASE
           WHEN order_net_revenue_eur ISNULL AND invoice_net_revenue_eur > 0 THEN '1. invoice_without_order'
           WHEN order_net_revenue_eur ISNULL AND invoice_net_revenue_eur < 0 THEN '2. refund_without_order'
           WHEN order_net_revenue_eur NOTNULL AND invoice_net_revenue_eur ISNULL THEN '3. missing_invoice'
           WHEN revenue_diff_eur = 0 THEN '6. no_mismatch'
           WHEN order_currency <> invoice_currency THEN '4. currency_and_revenue_mismatch'
           WHEN ifnull(order_refund_amount_eur, 0) <> ifnull(invoice_refund_amount_eur, 0)
               THEN '5. revenue_mismatch_refund'
           ELSE '7. revenue_mismatch'
       END AS discrepancy_type,
       revenue_diff_eur = 0 AND invoice_net_revenue_eur NOTNULL AS is_reconciled,
       total_invoice_events > 1 AS has_multiple_invoice_events,
       CASE
           WHEN invoice_lag_days ISNULL THEN 'a. not_invoiced'
           WHEN invoice_lag_days <= 30 THEN 'b. 0-30 days'
           WHEN invoice_lag_days <= 60 THEN 'c. 31-60 days'
           WHEN invoice_lag_days <= 90 THEN 'd. 61-90 days'
           ELSE 'e. 90+ days'
       END AS invoice_lag_bucket,
       abs(revenue_diff_eur) AS absolute_revenue_diff_eur
FROM $join_orders_invoices
