WITH by_type AS (
    SELECT discrepancy_type, count() AS row_count, sum(revenue_diff_eur) AS gap_eur,
           sum(absolute_revenue_diff_eur) AS absolute_gap_eur
    FROM $mart_revenue_reconciliation
    GROUP BY discrepancy_type
)
SELECT *, absolute_gap_eur::DOUBLE / nullif(sum(absolute_gap_eur) OVER (), 0)::DOUBLE AS gap_share,
       row_number() OVER (ORDER BY absolute_gap_eur DESC, discrepancy_type)::INT AS impact_rank
FROM by_type
