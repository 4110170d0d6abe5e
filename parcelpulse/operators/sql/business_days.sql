-- Weekdays from ship to promised date, both ends counted, negative when reversed.
SELECT delivery_id, ship_date, promised_delivery_date,
       CAST(CASE WHEN date_diff('day', DATE '1970-01-05', ship_date) <= date_diff('day', DATE '1970-01-05', promised_delivery_date) THEN (5 * floor((date_diff('day', DATE '1970-01-05', promised_delivery_date) + 1) / 7) + least((((date_diff('day', DATE '1970-01-05', promised_delivery_date) + 1) % 7) + 7) % 7, 5)) - (5 * floor((date_diff('day', DATE '1970-01-05', ship_date)) / 7) + least((((date_diff('day', DATE '1970-01-05', ship_date)) % 7) + 7) % 7, 5))
                 ELSE (5 * floor((date_diff('day', DATE '1970-01-05', promised_delivery_date)) / 7) + least((((date_diff('day', DATE '1970-01-05', promised_delivery_date)) % 7) + 7) % 7, 5)) - (5 * floor((date_diff('day', DATE '1970-01-05', ship_date) + 1) / 7) + least((((date_diff('day', DATE '1970-01-05', ship_date) + 1) % 7) + 7) % 7, 5)) END AS INTEGER) AS business_days
FROM clean_deliveries
