-- Failure reasons with their count and share of all failures, largest first.
SELECT failure_reason_code, failure_count,
       CAST((20000 * (failure_count) + (all_failed)) // nullif(2 * (all_failed), 0) AS DOUBLE) / 100 AS pct_of_failures
FROM (
    SELECT failure_reason_code, count(*) AS failure_count, sum(count(*)) OVER () AS all_failed
    FROM clean_deliveries
    WHERE lower(delivery_status) LIKE 'failed%'
    GROUP BY failure_reason_code
)
ORDER BY failure_count DESC, failure_reason_code NULLS LAST
