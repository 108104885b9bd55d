SELECT * FROM $int_consultations WHERE has_linked_order
