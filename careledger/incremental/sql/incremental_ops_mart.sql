WITH merged_orders AS $merge_order_changes, merged_cases AS $merged_consultations
SELECT * FROM (
    WITH shop_orders AS (SELECT * FROM merged_orders), consultations AS (SELECT * FROM merged_cases)
    SELECT * FROM $mart_ops_kpis
)
