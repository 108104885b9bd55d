-- Works out every order's balance on every day.
WITH entries AS (
    SELECT * FROM (
        SELECT order_id, order_paid_date AS day, order_net_revenue_eur AS net FROM $int_orders
        UNION ALL
        SELECT order_id, invoice_revenue_date, -invoice_net_revenue_eur FROM $int_invoices
    )
    WHERE order_id NOTNULL AND day NOTNULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date FROM entries
), balances AS (
    SELECT order_id, report_date, ifnull(sum(net), 0) AS balance
    FROM entries JOIN calendar ON day <= report_date
    GROUP BY ALL
), compared AS (
    SELECT *, balance <> 0 AS today, lag(balance <> 0, 1, false) OVER days AS yesterday,
           lag(balance <> 0, 2, false) OVER days AS day_before
    FROM balances
    WINDOW days AS (PARTITION BY order_id ORDER BY report_date)
)
SELECT report_date, count() FILTER (today) AS open_orders, count() FILTER (today AND NOT yesterday) AS opened_orders,
       count() FILTER (yesterday AND NOT today) AS cleared_orders,
       count() FILTER (today AND yesterday AND day_before) AS overdue_orders,
       sum(balance) AS gap_eur, sum(abs(balance)) AS absolute_gap_eur
FROM compared
GROUP BY report_date
