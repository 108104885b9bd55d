WITH explained AS (
    SELECT *, CASE
                  WHEN order_id ISNULL OR count(DISTINCT is_order) OVER same_order = 1
                      THEN if(is_order, 'uninvoiced', 'orphan')
                  WHEN sum(net) OVER same_order = 0 THEN 'timing'
                  ELSE 'mismatch'
              END AS item
    FROM $monthly_bookings
    WINDOW same_order AS (PARTITION BY order_id)
)
SELECT revenue_month, sum(net) AS difference_eur,
       sum(if(item = 'uninvoiced', net, 0)) AS uninvoiced_eur, sum(if(item = 'orphan', net, 0)) AS orphan_eur,
       sum(if(item = 'timing', net, 0)) AS timing_eur, sum(if(item = 'mismatch', net, 0)) AS mismatch_eur
FROM explained
GROUP BY revenue_month
