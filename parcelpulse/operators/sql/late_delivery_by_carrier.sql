-- Late deliveries per carrier: count, share of delivered rows and mean days late.
SELECT carrier, delivered, late, CAST((20000 * (late) + (delivered)) // nullif(2 * (delivered), 0) AS DOUBLE) / 100 AS late_pct, avg_days_late
FROM (
    SELECT carrier,
           count(*) FILTER (WHERE delivery_status IN ('Delivered', 'Delivered - Late')) AS delivered,
           count(*) FILTER (WHERE delivery_status = 'Delivered - Late') AS late,
           CAST(avg(CASE WHEN delivery_status = 'Delivered - Late' THEN actual_delivery_date - promised_delivery_date END) AS DOUBLE) AS avg_days_late
    FROM clean_deliveries
    GROUP BY carrier
)
