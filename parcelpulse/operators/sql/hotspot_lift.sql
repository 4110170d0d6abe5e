-- Each pair's failure rate over the overall failure rate.
SELECT region, carrier, total_deliveries, failures,
       (CAST(failures AS DOUBLE) / total_deliveries)
         / nullif(CAST(sum(failures) OVER () AS DOUBLE) / sum(total_deliveries) OVER (), 0) AS lift
FROM (
    SELECT region, carrier, count(*) AS total_deliveries, count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures
    FROM clean_deliveries
    GROUP BY region, carrier
)
