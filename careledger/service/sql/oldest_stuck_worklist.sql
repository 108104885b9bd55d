WITH cases AS (
    SELECT * FROM $int_consultations
), candidates AS (
    SELECT DISTINCT assignee, consultation_id, consultation_timestamp, consultation_date AS opened_on, current_status
    FROM cases ANTI JOIN (SELECT * FROM cases WHERE is_resolved OR is_closed_unresolved) USING (consultation_id)
    WHERE is_stuck AND consultation_id NOTNULL AND consultation_timestamp NOTNULL
)
SELECT assignee,
       row_number() OVER (PARTITION BY assignee ORDER BY consultation_timestamp, consultation_id, current_status)::INT
           AS queue_position,
       consultation_id, consultation_timestamp AS consultation_date, current_status,
       (DATE '2025-07-01' - opened_on)::BIGINT AS age_days, count() OVER (PARTITION BY assignee) AS queue_size
FROM candidates
QUALIFY queue_position <= 20
