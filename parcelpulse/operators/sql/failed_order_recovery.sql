SELECT f.delivery_id, f.order_id, r.delivery_id AS recovered_by, r.actual_delivery_date AS recovered_on,
       date_diff('day', f.promised_delivery_date, r.actual_delivery_date) AS wait_days
FROM clean_deliveries f
LEFT JOIN clean_deliveries r
    ON r.order_id = f.order_id AND r.ship_date > f.ship_date
    AND r.delivery_status IN ('Delivered', 'Delivered - Late') AND r.actual_delivery_date IS NOT NULL
WHERE f.delivery_status ILIKE 'failed%'
QUALIFY row_number() OVER (PARTITION BY f.delivery_id ORDER BY r.actual_delivery_date, r.delivery_id) = 1
