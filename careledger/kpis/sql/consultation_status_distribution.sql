SELECT CASE status_category
           WHEN 'terminal_success' THEN 'done'
           WHEN 'open_payment_blocked' THEN 'payment_pending'
           WHEN 'terminal_failure' THEN 'canceled_or_rejected'
           ELSE 'other'
       END AS status_group,
       count() AS consultation_count, count() / (SELECT count() FROM consultations) AS consultation_share
FROM $int_consultations
GROUP BY status_group
