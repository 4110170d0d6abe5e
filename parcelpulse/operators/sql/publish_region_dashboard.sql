, choices AS (
    SELECT c.*, choice.region AS chosen_region, delivery_status ILIKE 'failed%' AS failed,
           delivery_status IN ('Delivered', 'Delivered - Late') AS delivered,
           coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false) AS otif,
           CASE WHEN delivery_status IN ('Delivered', 'Delivered - Late') THEN date_diff('day', ship_date, actual_delivery_date) END AS lead
    FROM clean_deliveries c
    JOIN (SELECT DISTINCT region FROM clean_deliveries UNION ALL SELECT NULL) choice ON choice.region IS NULL OR choice.region = c.region
)
SELECT chosen_region, 'cards' AS visual, NULL AS region, NULL AS carrier, NULL AS failure_reason_code, NULL AS deliveries,
       count(*) FILTER (delivered) / count(*) AS first_attempt_rate, count(*) FILTER (otif) / count(*) AS otif_rate,
       NULL AS failure_rate, avg(lead) AS avg_lead_time_days
FROM choices GROUP BY chosen_region
UNION ALL
SELECT chosen_region, 'failure_bars', region, carrier, NULL, count(*), NULL, NULL, count(*) FILTER (failed) / count(*), NULL
FROM choices GROUP BY chosen_region, region, carrier
UNION ALL
SELECT chosen_region, 'root_causes', NULL, NULL, failure_reason_code, count(*), NULL, NULL, NULL, NULL
FROM choices WHERE failed GROUP BY chosen_region, failure_reason_code
UNION ALL
SELECT chosen_region, 'carrier_table', NULL, carrier, NULL, count(*), NULL, NULL, NULL, avg(lead)
FROM choices GROUP BY chosen_region, carrier
