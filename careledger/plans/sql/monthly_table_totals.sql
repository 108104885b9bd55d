SELECT table_name, report_month, count() AS row_count, count(DISTINCT order_id) AS order_count,
       ifnull(sum(order_net_revenue_eur), 0) AS order_net_eur
FROM (
    SELECT 'int_orders' AS table_name, order_revenue_month AS report_month, order_id, order_net_revenue_eur
    FROM $int_orders
    UNION ALL
    SELECT 'mart_revenue_reconciliation', revenue_month, order_id, order_net_revenue_eur
    FROM $mart_revenue_reconciliation
    UNION ALL
    SELECT 'mart_ops_kpis', consultation_month, order_id, order_net_revenue_eur FROM $mart_ops_kpis
)
GROUP BY ALL
