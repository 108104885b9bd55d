WITH per_order AS (
    SELECT count(consultation_id) AS contacts, count(consultation_id) FILTER (is_stuck) AS stuck
    FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id NOTNULL)
    LEFT JOIN $int_consultations USING (order_id)
    GROUP BY order_id
)
SELECT least(contacts, 3)::INT AS contact_level,
       count() AS order_count, sum(contacts)::BIGINT AS consultation_count, sum(stuck)::BIGINT AS stuck_count,
       order_count / (SELECT count() FROM per_order) AS order_share,
       consultation_count / (SELECT nullif(sum(contacts), 0) FROM per_order) AS consultation_share,
       avg(contacts) / (SELECT nullif(avg(contacts), 0) FROM per_order) AS workload_factor
FROM per_order
GROUP BY contact_level
