SELECT consultation_id, consultation_timestamp, resolution_timestamp, calendar_resolution_hours
FROM $int_consultations
