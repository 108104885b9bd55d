WITH periods (period_name, first_day, last_day) AS (
    VALUES ('2025-06', DATE '2025-06-01', DATE '2025-06-30'), ('2025-Q2', DATE '2025-04-01', DATE '2025-06-30'),
           ('all', NULL, NULL)
), by_type AS (
    SELECT period_name, discrepancy_type, count() AS row_count, sum(revenue_diff_eur) AS gap_eur,
           sum(absolute_revenue_diff_eur) AS absolute_gap_eur
    FROM periods JOIN $mart_revenue_reconciliation ON first_day ISNULL OR revenue_month BETWEEN first_day AND last_day
    GROUP BY ALL
), ranked AS (
    SELECT *, absolute_gap_eur / nullif(sum(absolute_gap_eur) OVER (PARTITION BY period_name), 0) AS gap_share,
           row_number() OVER (PARTITION BY period_name ORDER BY absolute_gap_eur DESC, discrepancy_type) AS impact_rank
    FROM by_type
), gaps AS (
    SELECT period_name, ifnull(sum(gap_eur), 0) AS gap_eur, ifnull(sum(absolute_gap_eur), 0) AS absolute_gap_eur
    FROM periods LEFT JOIN by_type USING (period_name)
    GROUP BY period_name
), paid AS (
    SELECT period_name, ifnull(sum(order_net_revenue_eur), 0) AS net_revenue_eur
    FROM periods LEFT JOIN $recognized_orders ON first_day ISNULL OR order_paid_date BETWEEN first_day AND last_day
    GROUP BY period_name
), placed AS (
    SELECT period_name, count(order_id) AS total_orders,
           count() FILTER (order_status = 'paid') / nullif(total_orders, 0) AS order_completion_rate,
           count() FILTER (order_status = 'partially_paid') / nullif(total_orders, 0) AS partial_payment_rate,
           quantile_cont(days_to_payment::DOUBLE, 0.5) AS median_days,
           quantile_cont(days_to_payment::DOUBLE, 0.9) AS p90_days
    FROM periods LEFT JOIN $int_orders ON first_day ISNULL OR order_date BETWEEN first_day AND last_day
    GROUP BY period_name
), contacts AS (
    SELECT period_name, count(consultation_id) AS total_consultations,
           count() FILTER (is_resolved AND calendar_resolution_hours <= 72) / nullif(total_consultations, 0)
               AS on_time_rate,
           count() FILTER (is_resolved) / nullif(total_consultations, 0) AS consultation_resolution_rate,
           quantile_cont(calendar_resolution_hours, 0.5) FILTER (is_resolved) AS median_hours,
           quantile_cont(calendar_resolution_hours, 0.9) FILTER (is_resolved) AS p90_hours,
           count() FILTER (is_sla_breached) / nullif(count() FILTER (is_resolved), 0) AS sla_breach_rate,
           count() FILTER (is_stuck) / nullif(total_consultations, 0) AS stuck_queue_rate,
           count() FILTER (is_repeat_contact_order) / nullif(count(consultation_id) FILTER (has_linked_order), 0)
               AS repeat_contact_rate
    FROM periods LEFT JOIN $mart_ops_kpis ON first_day ISNULL OR consultation_month BETWEEN first_day AND last_day
    GROUP BY period_name
), overall AS (
    SELECT *, gap_eur / nullif(net_revenue_eur, 0) AS gap_share,
           absolute_gap_eur / nullif(net_revenue_eur, 0) AS absolute_gap_share
    FROM gaps JOIN paid USING (period_name) JOIN placed USING (period_name) JOIN contacts USING (period_name)
)
SELECT period_name, discrepancy_type, figure, value
FROM ranked UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE (period_name, discrepancy_type))))
UNION ALL
SELECT period_name, NULL, figure, value
FROM overall UNPIVOT INCLUDE NULLS (value FOR figure IN (COLUMNS(* EXCLUDE (period_name))))
