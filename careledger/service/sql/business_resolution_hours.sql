-- Lists every working day's opening hours and adds up their overlap with each consultation.
WITH cases AS (
    SELECT *, least(consultation_timestamp, resolution_timestamp) AS earlier,
           greatest(consultation_timestamp, resolution_timestamp) AS later
    FROM $int_consultations
), days_touched AS (
    SELECT earlier, later, unnest(generate_series(
        date_trunc('day', timezone('Europe/Berlin', earlier)), timezone('Europe/Berlin', later), INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT earlier, later FROM cases)
), open_time AS (
    SELECT earlier, later, sum(greatest(0,
               epoch_us(least(later, timezone('Europe/Berlin', midnight + INTERVAL 18 HOUR)))
               - epoch_us(greatest(earlier, timezone('Europe/Berlin', midnight + INTERVAL 9 HOUR)))
           ))::BIGINT // 1000000 AS open_seconds
    FROM days_touched
    WHERE isodow(midnight) <= 5
    GROUP BY ALL
)
SELECT consultation_id, consultation_timestamp AS consultation_date, resolution_timestamp AS resolution_time,
       calendar_resolution_hours AS calendar_hours,
       sign(epoch_us(resolution_timestamp) - epoch_us(consultation_timestamp))
           * ((ifnull(open_seconds, 0) + 18) // 36) / 100 AS business_hours
FROM cases LEFT JOIN open_time USING (earlier, later)
