-- Row counts of the four published report tables.
SELECT 'headline' AS table_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'hotspots', count(*) FROM (SELECT region, carrier FROM clean_deliveries GROUP BY region, carrier HAVING count(*) >= 15 LIMIT 8)
UNION ALL SELECT 'root_causes', count(DISTINCT coalesce(failure_reason_code, chr(0))) FROM clean_deliveries WHERE lower(delivery_status) LIKE 'failed%'
UNION ALL SELECT 'lead_time_by_carrier', count(DISTINCT carrier) FROM clean_deliveries WHERE delivery_status IN ('Delivered', 'Delivered - Late')
