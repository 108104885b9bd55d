SELECT DISTINCT order_id, order_consultation_count FROM $join_consultation_counts WHERE order_id NOTNULL
