WITH issued AS (
    SELECT try_cast(invoice_id[5:] AS BIGINT) AS number, min(invoice_date) AS issued_on
    FROM invoices
    WHERE regexp_full_match(invoice_id, 'INV-[0-9]{1,18}')
    GROUP BY ALL
)
SELECT number + 1 AS first_missing, lead(number) OVER ascending - 1 AS last_missing,
       last_missing - number AS missing_count, issued_on AS date_before, lead(issued_on) OVER ascending AS date_after
FROM issued
WINDOW ascending AS (ORDER BY number)
QUALIFY missing_count > 0
