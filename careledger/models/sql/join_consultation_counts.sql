SELECT order_id, consultation_id,
       if(order_id ISNULL, NULL, count(consultation_id) OVER (PARTITION BY order_id)) AS order_consultation_count
FROM consultations
