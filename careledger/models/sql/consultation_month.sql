SELECT consultation_id, consultation_date, consultation_month
FROM $int_consultations
