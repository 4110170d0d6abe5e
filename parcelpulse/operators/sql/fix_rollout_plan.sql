, pairs AS (
    SELECT region, carrier, count(*) AS deliveries,
           coalesce(sum(c.unit_cost) FILTER (c.addressable AND delivery_status ILIKE 'failed%'), 0) AS addressable_cost
    FROM clean_deliveries LEFT JOIN failure_costs c USING (failure_reason_code)
    GROUP BY region, carrier
), ranked AS (
    SELECT *, sum(deliveries) OVER () AS all_deliveries,
           CASE WHEN deliveries >= 15 THEN row_number() OVER (PARTITION BY deliveries >= 15
                ORDER BY addressable_cost::DOUBLE / deliveries DESC, region NULLS LAST, carrier NULLS LAST) END AS priority
    FROM pairs
), options AS (
    SELECT *, priority IS NOT NULL AND addressable_cost * effectiveness > deliveries * cost_per_delivery AS pays
    FROM ranked CROSS JOIN roi_scenarios
), treated AS (
    SELECT *, CASE WHEN pays THEN greatest(0, least(deliveries, adoption * all_deliveries - coalesce(sum(deliveries) FILTER (pays) OVER (
                  PARTITION BY scenario ORDER BY priority ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) ELSE 0 END AS treated_deliveries
    FROM options
)
SELECT scenario, region, carrier, priority, deliveries, treated_deliveries,
       addressable_cost::DOUBLE * effectiveness::DOUBLE * treated_deliveries::DOUBLE / deliveries AS benefit,
       treated_deliveries::DOUBLE * cost_per_delivery::DOUBLE AS program_cost, benefit - program_cost AS net_value
FROM treated
