-- Failed deliveries with the cost of their reason code.
SELECT d.delivery_id, d.failure_reason_code, c.unit_cost, c.addressable
FROM clean_deliveries d LEFT JOIN failure_costs c ON d.failure_reason_code = c.failure_reason_code
WHERE lower(d.delivery_status) LIKE 'failed%'
