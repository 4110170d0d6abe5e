-- Carriers by failed deliveries, top five, ties by name.
SELECT carrier, failures, CAST(row_number() OVER (ORDER BY failures DESC, carrier) AS INTEGER) AS rank
FROM (SELECT carrier, count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures FROM clean_deliveries GROUP BY carrier)
ORDER BY failures DESC, carrier
LIMIT 5
