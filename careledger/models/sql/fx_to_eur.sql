SELECT order_id, order_currency, order_amount, order_amount_eur
FROM $int_orders
