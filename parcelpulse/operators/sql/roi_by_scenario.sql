-- The fix's return over the whole table per scenario.
SELECT s.scenario, t.deliveries, t.addressable_cost,
       CAST(t.addressable_cost * s.adoption * s.effectiveness AS DECIMAL(38,6)) AS benefit,
       CAST(t.deliveries * s.adoption * s.cost_per_delivery AS DECIMAL(38,6)) AS program_cost,
       CAST(t.addressable_cost * s.adoption * s.effectiveness - t.deliveries * s.adoption * s.cost_per_delivery AS DECIMAL(38,6)) AS net_value,
       CAST(t.addressable_cost * s.adoption * s.effectiveness AS DOUBLE)
         / nullif(CAST(t.deliveries * s.adoption * s.cost_per_delivery AS DOUBLE), 0) AS benefit_cost_ratio
FROM (SELECT count(*) AS deliveries, CAST(coalesce(sum(unit_cost) FILTER (WHERE lower(delivery_status) LIKE 'failed%' AND addressable), 0) AS DECIMAL(38,2)) AS addressable_cost FROM (SELECT d.*, c.unit_cost, c.addressable FROM clean_deliveries d LEFT JOIN failure_costs c USING (failure_reason_code))) t, roi_scenarios s
