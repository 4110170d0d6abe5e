-- Failures of each carrier against those expected from the regions it serves.
SELECT carrier, count(*) AS deliveries, count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures, sum(share) AS expected_failures,
       count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') / nullif(sum(share), 0) AS failure_ratio
FROM clean_deliveries
JOIN (SELECT region, avg(CASE WHEN lower(delivery_status) LIKE 'failed%' THEN 1.0 ELSE 0.0 END) AS share FROM clean_deliveries GROUP BY region) USING (region)
GROUP BY carrier
