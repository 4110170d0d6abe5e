-- Failures, cost and cost share per reason code.
SELECT failure_reason_code, failure_count, pct_of_failures, unit_cost, addressable, total_cost,
       CAST(total_cost AS DOUBLE) / nullif(CAST(sum(total_cost) OVER () AS DOUBLE), 0) AS share_of_cost
FROM (
    SELECT k.failure_reason_code, k.failure_count,
           CAST((20000 * (k.failure_count) + (sum(k.failure_count) OVER ())) // nullif(2 * (sum(k.failure_count) OVER ()), 0) AS DOUBLE) / 100 AS pct_of_failures,
           c.unit_cost, c.addressable, CAST(k.failure_count * c.unit_cost AS DECIMAL(38,2)) AS total_cost
    FROM (SELECT failure_reason_code, count(*) AS failure_count FROM clean_deliveries WHERE lower(delivery_status) LIKE 'failed%' GROUP BY 1) k
    LEFT JOIN failure_costs c ON k.failure_reason_code = c.failure_reason_code
)
