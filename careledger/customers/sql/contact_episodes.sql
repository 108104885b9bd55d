WITH contacts AS (
    SELECT DISTINCT customer_id, consultation_id, consultation_date
    FROM consultations
    WHERE customer_id NOTNULL AND consultation_id NOTNULL AND consultation_date NOTNULL
), spaced AS (
    SELECT *, epoch_us(consultation_date)
                  - epoch_us(lag(consultation_date) OVER (PARTITION BY customer_id ORDER BY consultation_date)) AS silence
    FROM contacts
), numbered AS (
    SELECT *, count() FILTER (silence ISNULL OR silence > 72 * 3600000000)
                  OVER (PARTITION BY customer_id ORDER BY consultation_date) AS episode_no
    FROM spaced
)
SELECT customer_id, episode_no, min(consultation_date) AS started_at, max(consultation_date) AS ended_at,
       count() AS contact_count, count() >= 3 AS is_repeat_contact
FROM numbered
GROUP BY customer_id, episode_no
