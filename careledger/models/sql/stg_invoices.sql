SELECT order_id || ifnull(invoice_id, invoice_status) || refund_amount::VARCHAR AS invoice_sk,
       * RENAME (refund_date AS invoice_refund_date, total_invoice_gross AS invoice_gross_amount,
                 refund_amount AS invoice_refund_amount),
       if(total_invoice_gross > 0, 'Revenue Invoice', if(refund_amount > 0, 'Refund Invoice', 'Others')) AS invoice_type
FROM invoices
