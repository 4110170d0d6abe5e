-- Failure rate per carrier and over all rows (carrier NULL).
SELECT carrier, count(*) AS deliveries, count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures,
       CAST(count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS DOUBLE) / nullif(CAST(count(*) AS DOUBLE), 0) AS failure_rate
FROM clean_deliveries
GROUP BY ROLLUP (carrier)
