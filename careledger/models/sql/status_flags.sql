SELECT consultation_id, current_status, is_resolved, is_closed_unresolved, is_stuck
FROM $int_consultations
