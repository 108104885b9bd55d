SELECT grouping(consultation_month) = 1 AS is_total, consultation_month,
       count() FILTER (contacts >= 3) AS repeat_consultations, count(consultation_id) AS linked_consultations,
       repeat_consultations / nullif(linked_consultations, 0) AS rate
FROM (SELECT *, count(consultation_id) OVER (PARTITION BY order_id) AS contacts FROM $linked_consultations)
GROUP BY ROLLUP (consultation_month)
