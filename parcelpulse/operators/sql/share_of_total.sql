-- Each region's failures and share of all failures.
SELECT region, failures, CAST(failures AS DOUBLE) / sum(failures) OVER () AS share_of_failures
FROM (SELECT region, count(*) AS failures FROM clean_deliveries WHERE lower(delivery_status) LIKE 'failed%' GROUP BY region)
