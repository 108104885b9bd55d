WITH merged_orders AS $merge_order_changes, merged_events AS $merged_invoices, merged_cases AS $merged_consultations
SELECT 1 AS edition, * FROM $monthly_table_totals
UNION ALL
SELECT 2, * FROM (
    WITH shop_orders AS (FROM merged_orders), invoices AS (FROM merged_events), consultations AS (FROM merged_cases)
    SELECT * FROM $monthly_table_totals
)
