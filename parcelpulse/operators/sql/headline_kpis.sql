-- The one-row headline: rates, record count, worst pair and top failure cause.
, worst AS (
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
    LIMIT 1
),
top_cause AS (
    SELECT failure_reason_code, failure_count,
           CAST((20000 * (failure_count) + (all_failed)) // nullif(2 * (all_failed), 0) AS DOUBLE) / 100 AS pct_of_failures
    FROM (
        SELECT failure_reason_code, count(*) AS failure_count, sum(count(*)) OVER () AS all_failed
        FROM clean_deliveries
        WHERE lower(delivery_status) LIKE 'failed%'
        GROUP BY failure_reason_code
    )
    ORDER BY failure_count DESC, failure_reason_code NULLS LAST
    LIMIT 1
)
SELECT
    (SELECT CAST((20000 * (count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late'))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 FROM clean_deliveries) AS first_attempt_pct,
    (SELECT CAST((20000 * (count(*) FILTER (WHERE coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 FROM clean_deliveries) AS otif_pct,
    (SELECT count(*) FROM clean_deliveries) AS total_records,
    (SELECT region FROM worst) AS worst_combo_region,
    (SELECT carrier FROM worst) AS worst_combo_carrier,
    (SELECT failure_rate_pct FROM worst) AS worst_combo_failure_rate,
    (SELECT failure_reason_code FROM top_cause) AS top_failure_cause,
    (SELECT pct_of_failures FROM top_cause) AS top_failure_cause_pct
