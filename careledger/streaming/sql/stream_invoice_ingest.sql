WITH invoices AS (SELECT DISTINCT * FROM invoice_additions)
SELECT event_id, received_at, * EXCLUDE (event_id, received_at) FROM $int_invoices
