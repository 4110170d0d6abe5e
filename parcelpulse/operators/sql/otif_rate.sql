-- Percentage of clean deliveries on time and in full.
SELECT CAST((20000 * (count(*) FILTER (WHERE coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS otif_pct
FROM clean_deliveries
