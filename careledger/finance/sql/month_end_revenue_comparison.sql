SELECT revenue_month, count() FILTER (is_order) AS order_count, count() FILTER (NOT is_order) AS invoice_count,
       sum(if(is_order, net, 0)) AS order_net_eur, sum(if(is_order, 0, -net)) AS invoice_net_eur,
       sum(net) AS difference_eur
FROM $monthly_bookings
GROUP BY revenue_month
