-- Reliability percentages per pair, region, carrier and in total.
SELECT CASE grouping(region, carrier) WHEN 0 THEN 'region_carrier' WHEN 1 THEN 'region'
            WHEN 2 THEN 'carrier' ELSE 'total' END AS level,
       region, carrier, count(*) AS deliveries,
       CAST((20000 * (count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late'))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS first_attempt_pct,
       CAST((20000 * (count(*) FILTER (WHERE coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS otif_pct,
       CAST((20000 * (count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%')) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS failure_rate_pct
FROM clean_deliveries
GROUP BY CUBE (region, carrier)
