SELECT file_name, field[1] AS consultation_id, field[2] AS customer_id, field[3] AS order_id,
       timezone('UTC', try_cast(field[4] AS TIMESTAMP)) AS consultation_date,
       timezone('UTC', try_cast(field[5] AS TIMESTAMP)) AS resolution_time,
       field[6] AS assignee, field[7] AS consultation_type, field[8] AS current_status
FROM $judged_export_lines
WHERE entity = 'consultations' AND verdict = 'accepted'
