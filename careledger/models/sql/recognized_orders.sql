SELECT * FROM $int_orders WHERE order_paid_date NOTNULL
