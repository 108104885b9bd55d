WITH logged AS (
    SELECT *, max(changed_at) OVER story AS valid_from,
           op <> 'delete' AND (ifnull(lag(op) OVER story, 'delete') = 'delete'
                               OR lag(current_status) OVER story IS DISTINCT FROM current_status) AS starts
    FROM (SELECT DISTINCT * FROM consultation_changes WHERE consultation_id NOTNULL)
    WINDOW story AS (PARTITION BY consultation_id ORDER BY change_id)
)
SELECT change_id, consultation_id, current_status, assignee, valid_from,
       lead(valid_from) OVER (PARTITION BY consultation_id ORDER BY change_id) AS valid_to,
       valid_to ISNULL AS is_current
FROM logged
WHERE starts OR op = 'delete'
QUALIFY starts
