-- Ship-to-delivery days of every delivered row.
SELECT carrier, CAST(actual_delivery_date - ship_date AS DOUBLE) AS lead_time_days
FROM clean_deliveries
WHERE delivery_status IN ('Delivered', 'Delivered - Late')
