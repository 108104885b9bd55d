WITH priced AS (
    SELECT *, if(order_currency = 'CHF', 1.09, 1.00)::DECIMAL(19, 2) AS rate FROM $stg_orders
)
SELECT priced.* EXCLUDE (order_refund_amount, order_status, rate),
       (order_amount * rate)::DECIMAL(22, 4) AS order_amount_eur,
       order_refund_amount,
       (order_refund_amount * rate)::DECIMAL(22, 4) AS order_refund_amount_eur,
       order_status,
       ifnull(order_paid_date, order_date) AS order_revenue_date,
       date_trunc('month', order_revenue_date)::DATE AS order_revenue_month,
       order_paid_timestamp NOTNULL AS is_recognized_revenue,
       (order_paid_date - order_date)::BIGINT AS days_to_payment,
       (order_amount::DECIMAL(19, 2) - order_refund_amount)::DECIMAL(19, 2) AS order_net_revenue,
       (order_net_revenue * rate)::DECIMAL(23, 4) AS order_net_revenue_eur,
       CASE
           WHEN days_to_payment ISNULL THEN 'e. Unpaid'
           WHEN days_to_payment < 0 THEN 'a. Invalid'
           WHEN days_to_payment <= 30 THEN 'b. 0-30 days'
           WHEN days_to_payment <= 60 THEN 'c. 31-60 days'
           WHEN days_to_payment <= 90 THEN 'd. 61-90 days'
           ELSE 'f. 90+ days'
       END AS days_to_payment_bucket
FROM priced
