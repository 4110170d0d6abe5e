-- Every breach of the delivery record invariants.
SELECT delivery_id, rule FROM (
    SELECT delivery_id, 'known_status' AS rule,
           coalesce(delivery_status IN ('Delivered', 'Delivered - Late', 'Failed - Wrong Address',
                    'Failed - Carrier Delay', 'Failed - Customer Unavailable'), false) AS ok
    FROM clean_deliveries
    UNION ALL
    SELECT delivery_id, 'planned_dates',
           coalesce(ship_date IS NOT NULL AND promised_delivery_date IS NOT NULL AND ship_date <= promised_delivery_date, false)
    FROM clean_deliveries
    UNION ALL
    SELECT delivery_id, 'failed_fields',
           coalesce(NOT starts_with(delivery_status, 'Failed') OR (
               failure_reason_code IS NOT DISTINCT FROM (CASE delivery_status
                   WHEN 'Failed - Wrong Address' THEN 'ADDR_ERR'
                   WHEN 'Failed - Carrier Delay' THEN 'CARRIER_DELAY'
                   WHEN 'Failed - Customer Unavailable' THEN 'CUST_UNAVAIL' END)
               AND delivery_status IN ('Failed - Wrong Address', 'Failed - Carrier Delay', 'Failed - Customer Unavailable')
               AND actual_delivery_date IS NULL AND order_complete IS NULL), false)
    FROM clean_deliveries
    UNION ALL
    SELECT delivery_id, 'delivered_fields',
           coalesce(NOT (delivery_status IN ('Delivered', 'Delivered - Late')) OR (actual_delivery_date IS NOT NULL AND order_complete IN ('Y', 'N')
               AND failure_reason_code IS NULL), false)
    FROM clean_deliveries
    UNION ALL
    SELECT delivery_id, 'lateness',
           coalesce(actual_delivery_date IS NULL
               OR ((delivery_status = 'Delivered - Late') = (actual_delivery_date > promised_delivery_date)), false)
    FROM clean_deliveries
)
WHERE NOT ok
