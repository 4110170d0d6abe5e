-- Effectiveness at which the fix breaks even per pair, at the moderate cost per delivery.
SELECT t.region, t.carrier, t.deliveries, t.addressable_cost, s.cost_per_delivery,
       CAST(t.deliveries * s.cost_per_delivery AS DOUBLE) / nullif(CAST(t.addressable_cost AS DOUBLE), 0) AS breakeven_effectiveness
FROM (SELECT region, carrier, count(*) AS deliveries,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%') AS failures,
           CAST(coalesce(sum(unit_cost) FILTER (WHERE lower(delivery_status) LIKE 'failed%'), 0) AS DECIMAL(38,2)) AS failure_cost,
           CAST(coalesce(sum(unit_cost) FILTER (WHERE lower(delivery_status) LIKE 'failed%' AND addressable), 0) AS DECIMAL(38,2)) AS addressable_cost,
           count(*) FILTER (WHERE lower(delivery_status) LIKE 'failed%' AND unit_cost IS NULL) AS unpriced_failures
    FROM (SELECT d.*, c.unit_cost, c.addressable FROM clean_deliveries d LEFT JOIN failure_costs c USING (failure_reason_code))
    GROUP BY region, carrier) t LEFT JOIN (SELECT cost_per_delivery FROM roi_scenarios WHERE scenario = 'moderate') s ON true
