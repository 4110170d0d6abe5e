-- The dashboard's three cards.
SELECT CAST(count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late')) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS first_attempt_rate,
       CAST(count(*) FILTER (WHERE coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false)) AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS otif_rate,
       CAST(avg(CASE WHEN delivery_status IN ('Delivered', 'Delivered - Late') THEN actual_delivery_date - ship_date END) AS DOUBLE) AS avg_lead_time_days
FROM clean_deliveries
