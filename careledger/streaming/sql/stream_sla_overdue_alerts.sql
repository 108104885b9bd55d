SELECT consultation_id, min(consultation_date) FILTER (op = 'insert') AS opened_at,
       opened_at + INTERVAL 72 HOUR AS deadline_at,
       min(changed_at) FILTER (op = 'delete' OR current_status IN ('done', 'canceled', 'rejected')) AS closed_at
FROM consultation_changes
WHERE consultation_id NOTNULL
GROUP BY consultation_id
HAVING deadline_at < TIMESTAMPTZ '2025-08-01 00:00:00+00' AND (closed_at <= deadline_at) IS NOT TRUE
