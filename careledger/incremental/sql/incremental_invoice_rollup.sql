WITH merged AS $merged_invoices
SELECT * FROM (WITH invoices AS (SELECT * FROM merged) SELECT * FROM $int_invoices_aggregated)
