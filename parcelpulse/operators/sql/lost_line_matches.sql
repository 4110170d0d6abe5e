SELECT l.source_file, l.source_line, count(DISTINCT d.delivery_id) AS matches,
       CASE WHEN count(DISTINCT d.delivery_id) = 1 THEN min(d.delivery_id) END AS delivery_id
FROM export_lines l
LEFT JOIN clean_deliveries d
    ON d.order_id IS NOT DISTINCT FROM l.order_id
    AND d.carrier = l.carrier
    AND d.ship_date IS NOT DISTINCT FROM l.ship_date
    AND d.promised_delivery_date IS NOT DISTINCT FROM l.promised_delivery_date
    AND d.actual_delivery_date IS NOT DISTINCT FROM l.actual_delivery_date
    AND d.delivery_status = l.delivery_status
    AND d.failure_reason_code IS NOT DISTINCT FROM l.failure_reason_code
    AND d.order_complete IS NOT DISTINCT FROM l.order_complete
    AND d.distance_miles IS NOT DISTINCT FROM l.distance_miles
    AND (d.region = l.region OR 'Unknown' IN (d.region, l.region))
WHERE l.delivery_id IS NULL
GROUP BY l.source_file, l.source_line
