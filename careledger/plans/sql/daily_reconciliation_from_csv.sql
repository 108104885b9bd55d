WITH shop_orders AS $load_orders_csv, invoices AS $load_invoices_csv
SELECT revenue_month, discrepancy_type, count() AS row_count, count() FILTER (is_reconciled) AS reconciled_count,
       sum(revenue_diff_eur) AS gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur
FROM $mart_revenue_reconciliation
GROUP BY revenue_month, discrepancy_type
