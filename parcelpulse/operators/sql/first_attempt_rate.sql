-- Percentage of clean deliveries delivered at the first attempt.
SELECT CAST((20000 * (count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late'))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS first_attempt_pct
FROM clean_deliveries
