SELECT 'stg_orders' AS model_name, count() AS row_count, NULL::DECIMAL(38, 4) AS net_revenue_eur FROM $stg_orders
UNION ALL SELECT 'stg_invoices', count(), NULL FROM $stg_invoices
UNION ALL SELECT 'stg_consultations', count(), NULL FROM $stg_consultations
UNION ALL SELECT 'stg_customers', count(), NULL FROM $stg_customers
UNION ALL SELECT 'int_orders', count(), sum(order_net_revenue_eur) FROM $int_orders
UNION ALL SELECT 'int_invoices', count(), sum(invoice_net_revenue_eur) FROM $int_invoices
UNION ALL SELECT 'int_invoices_aggregated', count(), sum(invoice_net_revenue_eur) FROM $int_invoices_aggregated
UNION ALL SELECT 'int_consultations', count(), NULL FROM $int_consultations
UNION ALL SELECT 'mart_revenue_reconciliation', count(), sum(invoice_net_revenue_eur) FROM $mart_revenue_reconciliation
UNION ALL SELECT 'mart_ops_kpis', count(), NULL FROM $mart_ops_kpis
