-- Clean deliveries whose status marks a failed attempt.
SELECT * FROM clean_deliveries WHERE lower(delivery_status) LIKE 'failed%'
