SELECT d.distance_miles - d.distance_miles % 100 AS from_miles, count(*) AS deliveries,
       count(*) FILTER (d.delivery_status LIKE 'Failed%') AS failures, sum(c.unit_cost) AS failure_cost
FROM clean_deliveries d
LEFT JOIN failure_costs c ON c.failure_reason_code = d.failure_reason_code AND d.delivery_status LIKE 'Failed%'
GROUP BY 1
