SELECT consultation_id, order_id, order_consultation_count, is_repeat_contact_order
FROM $mart_ops_kpis
