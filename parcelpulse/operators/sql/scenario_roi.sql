-- The fix's return per region, carrier and scenario.
SELECT t.region, t.carrier, s.scenario, t.deliveries, t.addressable_cost,
       CAST(t.addressable_cost * s.adoption * s.effectiveness AS DECIMAL(38,6)) AS benefit,
       CAST(t.deliveries * s.adoption * s.cost_per_delivery AS DECIMAL(38,6)) AS program_cost,
       CAST(t.addressable_cost * s.adoption * s.effectiveness - t.deliveries * s.adoption * s.cost_per_delivery AS DECIMAL(38,6)) AS net_value,
       CAST(t.addressable_cost * s.adoption * s.effectiveness AS DOUBLE)
         / nullif(CAST(t.deliveries * s.adoption * s.cost_per_delivery AS DOUBLE), 0) AS benefit_cost_ratio
FROM (SELECT region, carrier, count(*) AS deliveries,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures,
           CAST(coalesce(sum(unit_cost) FILTER (WHERE lower(delivery_status) LIKE 'failed%'), 0) AS DECIMAL(38,2)) AS failure_cost,
           CAST(coalesce(sum(unit_cost) FILTER (WHERE lower(delivery_status) LIKE 'failed%' AND addressable), 0) AS DECIMAL(38,2)) AS addressable_cost,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%' AND unit_cost IS NULL) AS unpriced_failures
    FROM (SELECT d.*, c.unit_cost, c.addressable FROM clean_deliveries d LEFT JOIN failure_costs c USING (failure_reason_code))
    GROUP BY region, carrier) t, roi_scenarios s
