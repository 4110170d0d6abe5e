-- Failure causes per region and carrier with their share of the pair's failures.
SELECT region, carrier, failure_reason_code, failure_count, segment_failures,
       CAST((20000 * (failure_count) + (segment_failures)) // nullif(2 * (segment_failures), 0) AS DOUBLE) / 100 AS pct_of_segment_failures
FROM (
    SELECT region, carrier, failure_reason_code, count(*) AS failure_count,
           CAST(sum(count(*)) OVER (PARTITION BY region, carrier) AS BIGINT) AS segment_failures
    FROM clean_deliveries
    WHERE lower(delivery_status) LIKE 'failed%'
    GROUP BY region, carrier, failure_reason_code
)
