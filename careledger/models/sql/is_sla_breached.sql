SELECT consultation_id, is_resolved, calendar_resolution_hours, is_sla_breached
FROM $int_consultations
