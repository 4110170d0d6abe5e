-- Mean lead time per region and over all rows (region NULL).
SELECT region, CAST(avg(CASE WHEN delivery_status IN ('Delivered', 'Delivered - Late') THEN actual_delivery_date - ship_date END) AS DOUBLE) AS avg_lead_time_days, count(CASE WHEN delivery_status IN ('Delivered', 'Delivered - Late') THEN actual_delivery_date - ship_date END) AS n_lead_times
FROM clean_deliveries
GROUP BY ROLLUP (region)
