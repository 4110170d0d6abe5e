-- Deliveries, failures and failure percentage per ship week (weeks start Monday).
SELECT ship_week, deliveries, failures, CAST((20000 * (failures) + (deliveries)) // nullif(2 * (deliveries), 0) AS DOUBLE) / 100 AS failure_rate_pct
FROM (
    SELECT CAST(date_trunc('week', ship_date) AS DATE) AS ship_week, count(*) AS deliveries,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures
    FROM clean_deliveries
    GROUP BY 1
)
