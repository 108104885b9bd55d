SELECT revenue_month, discrepancy_type, count() AS row_count,
       sum(revenue_diff_eur) AS gap_eur, sum(absolute_revenue_diff_eur) AS absolute_gap_eur
FROM (
    SELECT * FROM $mart_revenue_reconciliation WHERE revenue_month IS DISTINCT FROM DATE '2025-06-01'
    UNION ALL
    SELECT * FROM $incremental_reconciliation_mart WHERE revenue_month = DATE '2025-06-01'
)
GROUP BY revenue_month, discrepancy_type
