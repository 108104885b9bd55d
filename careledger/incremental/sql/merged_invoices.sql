SELECT * FROM invoices
UNION ALL
SELECT DISTINCT ON (event_id) * EXCLUDE (event_id, received_at) FROM invoice_additions
