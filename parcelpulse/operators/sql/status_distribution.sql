-- Clean deliveries per status, largest first.
SELECT delivery_status, count(*) AS deliveries
FROM clean_deliveries
GROUP BY delivery_status
ORDER BY deliveries DESC, delivery_status
