-- Deliveries and mean lead time per carrier and in total (carrier NULL).
SELECT carrier, count(*) AS deliveries, CAST(avg(CASE WHEN delivery_status IN ('Delivered', 'Delivered - Late') THEN actual_delivery_date - ship_date END) AS DOUBLE) AS avg_lead_time_days
FROM clean_deliveries
GROUP BY ROLLUP (carrier)
