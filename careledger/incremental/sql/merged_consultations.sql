SELECT * FROM consultations ANTI JOIN consultation_changes USING (consultation_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op)
FROM (
    SELECT DISTINCT ON (consultation_id) * FROM consultation_changes WHERE consultation_id NOTNULL ORDER BY change_id DESC
)
WHERE op <> 'delete'
