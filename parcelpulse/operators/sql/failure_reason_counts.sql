-- Delivery ids per failure reason among failed rows.
SELECT failure_reason_code, count(delivery_id) AS delivery_count
FROM clean_deliveries
WHERE lower(delivery_status) LIKE 'failed%'
GROUP BY failure_reason_code
