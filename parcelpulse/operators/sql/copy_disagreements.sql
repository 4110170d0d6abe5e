-- Ids whose cleaned copies disagree, per field.
SELECT delivery_id, field, count(DISTINCT coalesce(value, chr(0) || 'null')) AS n_values FROM (
    SELECT delivery_id, 'order_id' AS field, CAST(order_id AS VARCHAR) AS value FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'region', region FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'carrier', carrier FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'ship_date', CAST(ship_date AS VARCHAR) FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'promised_delivery_date', CAST(promised_delivery_date AS VARCHAR) FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'actual_delivery_date', CAST(actual_delivery_date AS VARCHAR) FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'delivery_status', delivery_status FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'failure_reason_code', failure_reason_code FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'order_complete', order_complete FROM export_lines WHERE delivery_id IS NOT NULL
    UNION ALL SELECT delivery_id, 'distance_miles', CAST(distance_miles AS VARCHAR) FROM export_lines WHERE delivery_id IS NOT NULL
)
GROUP BY delivery_id, field
HAVING count(DISTINCT coalesce(value, chr(0) || 'null')) >= 2
