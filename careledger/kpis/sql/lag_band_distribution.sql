WITH banded (lag_kind, report_month, band) AS (
    SELECT 'payment', order_revenue_month, days_to_payment_bucket FROM $int_orders
    UNION ALL SELECT 'invoice', revenue_month, invoice_lag_bucket FROM $mart_revenue_reconciliation
    UNION ALL SELECT 'resolution', consultation_month, sla_bucket FROM $int_consultations WHERE is_resolved
)
SELECT lag_kind, report_month, band, count() AS row_count,
       count() / sum(count()) OVER (PARTITION BY lag_kind, report_month) AS band_share
FROM banded
GROUP BY lag_kind, report_month, band
