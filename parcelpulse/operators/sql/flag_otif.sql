-- 1 when on time and in full, else 0.
SELECT delivery_id, CAST(coalesce(delivery_status = 'Delivered' AND order_complete = 'Y' AND actual_delivery_date <= promised_delivery_date, false) AS INTEGER) AS otif FROM clean_deliveries
