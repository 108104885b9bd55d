WITH contacts AS (
    SELECT DISTINCT customer_id, epoch_us(consultation_timestamp) AS micros, consultation_id, lifecycle_stage
    FROM $int_consultations
    WHERE customer_id NOTNULL AND consultation_timestamp NOTNULL AND consultation_id NOTNULL
), steps AS (
    SELECT customer_id, lifecycle_stage AS from_stage, lead(lifecycle_stage) OVER journey AS to_stage,
           (lead(micros) OVER journey - micros) / 3600000000 AS gap_hours
    FROM contacts
    WINDOW journey AS (PARTITION BY customer_id ORDER BY micros, consultation_id, lifecycle_stage)
)
SELECT from_stage, to_stage, count() AS transition_count, count(DISTINCT customer_id) AS customer_count,
       count() / sum(count()) OVER (PARTITION BY from_stage) AS transition_share, avg(gap_hours) AS mean_gap_hours
FROM steps
WHERE to_stage NOTNULL
GROUP BY from_stage, to_stage
