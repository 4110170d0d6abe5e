, months AS (
    SELECT DISTINCT strftime(extracted_at AT TIME ZONE 'UTC', '%Y-%m') AS as_of_month FROM delivery_export
), states AS (
    SELECT m.as_of_month, l.*
    FROM months m JOIN export_lines l ON strftime(l.extracted_at AT TIME ZONE 'UTC', '%Y-%m') <= m.as_of_month
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY m.as_of_month, delivery_id ORDER BY region = 'Unknown', extracted_at, source_file, source_line) = 1
), figures AS (
    SELECT as_of_month, strftime(ship_date, '%Y-%m') AS ship_month, count(*) AS deliveries,
           CAST((20000 * (count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late'))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS first_attempt_pct,
           CAST((20000 * (count(*) FILTER (WHERE coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false))) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS otif_pct,
           CAST((20000 * (count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%')) + (count(*))) // nullif(2 * (count(*)), 0) AS DOUBLE) / 100 AS failure_rate_pct
    FROM states GROUP BY ALL
)
-- The export cleaned anew as of the end of every extraction month.
SELECT f.*, CAST((20000 * (f.deliveries) + (z.deliveries)) // nullif(2 * (z.deliveries), 0) AS DOUBLE) / 100 AS known_pct
FROM figures f LEFT JOIN figures z
  ON z.ship_month IS NOT DISTINCT FROM f.ship_month AND z.as_of_month = (SELECT max(as_of_month) FROM months)
