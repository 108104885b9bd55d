WITH earlier AS (
    SELECT order_id, count() FILTER (NOT is_reconciled) AS unsettled, sum(absolute_revenue_diff_eur) AS gap
    FROM $mart_revenue_reconciliation
    GROUP BY order_id
), later AS (
    SELECT order_id, count() FILTER (NOT is_reconciled) AS unsettled, sum(absolute_revenue_diff_eur) AS gap
    FROM $incremental_reconciliation_mart
    GROUP BY order_id
), compared AS (
    SELECT order_id, ifnull(earlier.unsettled, 0) AS open_before, ifnull(later.unsettled, 0) AS open_after,
           ifnull(earlier.gap, 0) AS gap_before_eur, ifnull(later.gap, 0) AS gap_after_eur
    FROM earlier FULL JOIN later USING (order_id)
)
SELECT order_id, if(open_before = 0, 'opened', if(open_after = 0, 'cleared', 'changed')) AS change_kind,
       * EXCLUDE (order_id)
FROM compared
WHERE order_id NOTNULL AND (open_before <> open_after OR gap_before_eur <> gap_after_eur)
