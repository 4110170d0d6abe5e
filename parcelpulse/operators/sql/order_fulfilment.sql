-- Sales orders: whether and when all deliveries of an order arrived.
SELECT * EXCLUDE (order_otif), date_diff('day', first_ship_date, completed_on) AS order_days, order_otif
FROM (
    SELECT order_id, count(*) AS deliveries, count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures,
           count(DISTINCT carrier) AS carriers, min(ship_date) AS first_ship_date,
           CASE WHEN bool_and(delivery_status IN ('Delivered', 'Delivered - Late') AND actual_delivery_date IS NOT NULL) THEN max(actual_delivery_date) END AS completed_on,
           bool_and(coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false)) AS order_otif
    FROM clean_deliveries WHERE order_id IS NOT NULL GROUP BY order_id
)
