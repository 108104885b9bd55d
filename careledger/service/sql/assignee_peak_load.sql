WITH handled AS (
    SELECT * FROM consultations
    WHERE assignee NOTNULL AND current_status IN ('done', 'canceled', 'rejected') AND resolution_time > consultation_date
), steps (assignee, instant, step) AS (
    SELECT assignee, consultation_date, 1 FROM handled UNION ALL SELECT assignee, resolution_time, -1 FROM handled
)
SELECT assignee, count() // 2 AS handled_count, max(in_hand)::BIGINT AS peak_load,
       first(instant ORDER BY in_hand DESC, instant) AS peak_at
FROM (SELECT *, sum(step) OVER (PARTITION BY assignee ORDER BY instant) AS in_hand FROM steps)
GROUP BY assignee
