-- The export's lines with empty text as NULL.
SELECT nullif(delivery_id, '') AS delivery_id, nullif(order_id, '') AS order_id, nullif(region, '') AS region, nullif(carrier, '') AS carrier, nullif(ship_date, '') AS ship_date, nullif(promised_delivery_date, '') AS promised_delivery_date, nullif(actual_delivery_date, '') AS actual_delivery_date, nullif(delivery_status, '') AS delivery_status, nullif(failure_reason_code, '') AS failure_reason_code, nullif(order_complete, '') AS order_complete, nullif(distance_miles, '') AS distance_miles,
       source_file, source_line, extracted_at
FROM delivery_export
