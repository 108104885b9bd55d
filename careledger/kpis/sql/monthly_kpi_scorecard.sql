WITH of_orders AS (
    SELECT date_trunc('month', order_date)::DATE AS report_month,
           count(order_id)::DOUBLE AS total_orders,
           count() FILTER (order_status = 'paid') / nullif(total_orders, 0) AS order_completion_rate,
           count() FILTER (order_status = 'partially_paid') / nullif(total_orders, 0) AS partial_payment_rate,
           quantile_cont(days_to_payment::DOUBLE, 0.5) AS median_days,
           quantile_cont(days_to_payment::DOUBLE, 0.9) AS p90_days
    FROM $int_orders
    GROUP BY report_month
), of_consultations AS (
    SELECT consultation_month AS report_month,
           count(consultation_id)::DOUBLE AS total_consultations,
           count() FILTER (is_resolved AND calendar_resolution_hours <= 72) / nullif(total_consultations, 0)
               AS on_time_rate,
           count() FILTER (is_resolved) / nullif(total_consultations, 0) AS consultation_resolution_rate,
           quantile_cont(calendar_resolution_hours, 0.5) FILTER (is_resolved) AS median_hours,
           quantile_cont(calendar_resolution_hours, 0.9) FILTER (is_resolved) AS p90_hours,
           count() FILTER (is_sla_breached) / nullif(count() FILTER (is_resolved), 0) AS sla_breach_rate,
           count() FILTER (is_stuck) / nullif(total_consultations, 0) AS stuck_queue_rate
    FROM $int_consultations
    GROUP BY report_month
), of_repeats AS (
    SELECT consultation_month AS report_month, rate AS repeat_contact_rate FROM $repeat_contact_rate
), of_repeat_orders AS (
    SELECT date_trunc('month', order_date)::DATE AS report_month,
           count() FILTER (order_consultation_count >= 3) / nullif(count(order_id), 0) AS repeat_contact_order_rate
    FROM $int_orders LEFT JOIN $consultations_per_order USING (order_id)
    GROUP BY report_month
), of_assignees AS (
    SELECT consultation_month AS report_month, count()::DOUBLE AS active_assignees,
           avg(total_load) AS mean_assignee_load, max(total_load)::DOUBLE AS highest_assignee_load,
           avg(resolution_rate) AS mean_assignee_resolution_rate, avg(stuck_rate) AS mean_assignee_stuck_rate
    FROM $assignee_load
    WHERE assignee NOTNULL
    GROUP BY report_month
), figures AS (
    SELECT *
    FROM (
        FROM of_orders FULL JOIN of_consultations USING (report_month) LEFT JOIN of_repeats USING (report_month)
        LEFT JOIN of_repeat_orders USING (report_month) LEFT JOIN of_assignees USING (report_month)
    )
    UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(* EXCLUDE (report_month))))
    WHERE report_month NOTNULL
)
SELECT this.report_month,
       CASE
           WHEN this.kpi IN ('total_orders', 'total_consultations') THEN 'volume'
           WHEN this.kpi = 'on_time_rate' THEN 'headline'
           WHEN this.kpi IN ('order_completion_rate', 'partial_payment_rate', 'median_days', 'p90_days')
               THEN 'order_fulfilment'
           WHEN this.kpi IN ('stuck_queue_rate', 'repeat_contact_rate', 'repeat_contact_order_rate') THEN 'quality'
           WHEN this.kpi LIKE '%assignee%' THEN 'team_capacity'
           ELSE 'desk'
       END AS area,
       this.kpi, this.value, this.value - earlier.value AS change
FROM figures AS this
LEFT JOIN figures AS earlier ON earlier.kpi = this.kpi AND earlier.report_month + INTERVAL 1 MONTH = this.report_month
