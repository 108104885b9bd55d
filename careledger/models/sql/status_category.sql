SELECT consultation_id, current_status, status_category
FROM $int_consultations
