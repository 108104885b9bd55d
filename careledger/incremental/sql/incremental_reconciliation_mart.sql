WITH merged_orders AS $merge_order_changes, merged_events AS $merged_invoices
SELECT * FROM (
    WITH shop_orders AS (SELECT * FROM merged_orders), invoices AS (SELECT * FROM merged_events)
    SELECT * FROM $mart_revenue_reconciliation
)
