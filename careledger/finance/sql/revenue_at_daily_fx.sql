WITH rated AS (
    SELECT o.*, if(order_currency = 'EUR', 1, eur_rate)::DECIMAL(10, 6) AS rate
    FROM $recognized_orders AS o
    ASOF LEFT JOIN fx_rates ON order_currency = currency AND order_paid_date >= rate_date
    WHERE order_net_revenue NOTNULL
)
SELECT order_revenue_month AS revenue_month, order_currency, count() AS order_count,
       count() - count(rate) AS unrated_count,
       sum(if(rate ISNULL, 0, order_net_revenue_eur))::DECIMAL(38, 8) AS fixed_rate_eur,
       ifnull(sum(order_net_revenue * rate), 0)::DECIMAL(38, 8) AS daily_rate_eur,
       daily_rate_eur - fixed_rate_eur AS fx_effect_eur
FROM rated
GROUP BY order_revenue_month, order_currency
