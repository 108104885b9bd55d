WITH spans AS (
    SELECT lifecycle_stage, consultation_date AS opened_on, if(is_stuck, NULL, resolution_date) AS closed_on,
           count() AS cases
    FROM $int_consultations
    WHERE consultation_date NOTNULL
      AND (is_stuck OR (is_resolved OR is_closed_unresolved) AND resolution_timestamp >= consultation_timestamp)
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM spans
)
SELECT report_date, lifecycle_stage,
       sum(if(opened_on = report_date, cases, 0))::BIGINT AS opened_count,
       sum(if(closed_on = report_date, cases, 0))::BIGINT AS closed_count,
       sum(if(opened_on > report_date OR closed_on <= report_date, 0, cases))::BIGINT AS open_count
FROM calendar, spans
GROUP BY report_date, lifecycle_stage
