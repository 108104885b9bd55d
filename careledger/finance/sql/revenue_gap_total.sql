SELECT *, gap_eur::DOUBLE / nullif(net_revenue_eur, 0)::DOUBLE AS gap_share,
       absolute_gap_eur::DOUBLE / nullif(net_revenue_eur, 0)::DOUBLE AS absolute_gap_share
FROM (
    SELECT ifnull(sum(revenue_diff_eur), 0) AS gap_eur, ifnull(sum(absolute_revenue_diff_eur), 0) AS absolute_gap_eur,
           (SELECT ifnull(sum(order_net_revenue_eur), 0) FROM $recognized_orders) AS net_revenue_eur
    FROM $mart_revenue_reconciliation
)
