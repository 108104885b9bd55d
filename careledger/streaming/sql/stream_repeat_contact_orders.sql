SELECT order_id, count() AS consultation_count, min(consultation_date) AS first_contact_at,
       list(consultation_date ORDER BY consultation_date NULLS LAST)[3] AS third_contact_at,
       max(consultation_date) AS last_contact_at
FROM consultations
WHERE order_id NOTNULL AND consultation_id NOTNULL
GROUP BY order_id
HAVING count() >= 3
