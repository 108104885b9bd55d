SELECT consultation_id, is_resolved, calendar_resolution_hours, sla_bucket
FROM $int_consultations
