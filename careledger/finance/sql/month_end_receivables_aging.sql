WITH placed AS (
    SELECT * FROM $int_orders
), month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date)::TIMESTAMP, INTERVAL 1 MONTH))) AS month_end
    FROM placed
)
SELECT month_end,
       CASE WHEN month_end - order_date > 90 THEN '90+' WHEN month_end - order_date > 60 THEN '61-90'
            WHEN month_end - order_date > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count() AS order_count, sum(ifnull(order_amount_eur, 0)) AS outstanding_eur
FROM month_ends JOIN placed ON order_date <= month_end AND (order_paid_date ISNULL OR order_paid_date > month_end)
GROUP BY ALL
