SELECT consultation_id, customer_id, order_id,
       consultation_date AS consultation_timestamp, timezone('UTC', raw.consultation_date)::DATE AS consultation_date,
       resolution_time AS resolution_timestamp, timezone('UTC', resolution_time)::DATE AS resolution_date,
       assignee, consultation_type, current_status
FROM consultations AS raw
