SELECT consultation_id, order_id, has_linked_order
FROM $int_consultations
