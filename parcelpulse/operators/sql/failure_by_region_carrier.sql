-- Worst region and carrier combinations with at least 15 deliveries, top 8.
SELECT region, carrier, total_deliveries, failures,
       CAST((20000 * (failures) + (total_deliveries)) // nullif(2 * (total_deliveries), 0) AS DOUBLE) / 100 AS failure_rate_pct
FROM (
    SELECT region, carrier, count(*) AS total_deliveries,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures
    FROM clean_deliveries
    GROUP BY region, carrier
)
WHERE total_deliveries >= 15
ORDER BY failure_rate_pct DESC, region, carrier
LIMIT 8
