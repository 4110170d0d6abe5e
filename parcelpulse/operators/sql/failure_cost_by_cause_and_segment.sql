-- Failures and their cost per region, carrier and reason code.
SELECT k.region, k.carrier, k.failure_reason_code, k.failures,
       CAST(k.failures * c.unit_cost AS DECIMAL(38,2)) AS failure_cost, c.addressable
FROM (SELECT region, carrier, failure_reason_code, count(*) AS failures
      FROM clean_deliveries WHERE lower(delivery_status) LIKE 'failed%' GROUP BY 1, 2, 3) k
LEFT JOIN failure_costs c ON k.failure_reason_code = c.failure_reason_code
