SELECT (4 - bit_count(grouping(revenue_month, user_country, product_name, discrepancy_type)))::INT AS drill_depth,
       revenue_month, user_country, product_name, discrepancy_type,
       count() AS row_count, avg(is_reconciled::INT) AS reconciled_rate,
       ifnull(sum(revenue_diff_eur), 0) AS gap_eur, ifnull(sum(absolute_revenue_diff_eur), 0) AS absolute_gap_eur
FROM $mart_revenue_reconciliation
GROUP BY ROLLUP (revenue_month, user_country, product_name, discrepancy_type)
