SELECT * FROM shop_orders ANTI JOIN order_changes USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op)
FROM (SELECT DISTINCT ON (order_id) * FROM order_changes WHERE order_id NOTNULL ORDER BY change_id DESC)
WHERE op <> 'delete'
