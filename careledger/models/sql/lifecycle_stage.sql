SELECT consultation_id, consultation_type, lifecycle_stage
FROM $int_consultations
