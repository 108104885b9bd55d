WITH paid AS (
    SELECT order_revenue_month AS paid_month, order_net_revenue_eur AS net, order_refund_amount_eur AS refund,
           (SELECT date_trunc('month', max(refund_date))::DATE FROM invoices AS i WHERE i.order_id = o.order_id)
               AS refund_month
    FROM $recognized_orders AS o
    WHERE order_net_revenue NOTNULL
), entries (revenue_month, booked, moved_out, moved_in) AS (
    SELECT paid_month, net, if(refund_month <> paid_month, refund, 0), 0 FROM paid
    UNION ALL SELECT refund_month, 0, 0, refund FROM paid WHERE refund_month <> paid_month AND refund <> 0
)
SELECT revenue_month, sum(booked) AS booked_net_eur, sum(moved_out) AS refunds_out_eur,
       sum(moved_in) AS refunds_in_eur, sum(booked + moved_out - moved_in) AS restated_net_eur
FROM entries
GROUP BY revenue_month
