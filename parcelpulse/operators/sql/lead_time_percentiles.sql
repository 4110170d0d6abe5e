-- Exact median and 90th percentile of lead time per carrier: the smallest lead time
-- whose position in the carrier's sorted lead times reaches the percent of its count.
, lead AS (
    SELECT carrier, actual_delivery_date - ship_date AS lt
    FROM clean_deliveries
    WHERE delivery_status IN ('Delivered', 'Delivered - Late')
),
ranked AS (
    SELECT carrier, lt,
           row_number() OVER (PARTITION BY carrier ORDER BY lt) AS pos,
           count(*) OVER (PARTITION BY carrier) AS n
    FROM lead
    WHERE lt IS NOT NULL
)
SELECT c.carrier,
       coalesce(max(r.n), 0) AS n_deliveries,
       min(r.lt) FILTER (WHERE 100 * r.pos >= 50 * r.n) AS median_lead_time_days,
       min(r.lt) FILTER (WHERE 100 * r.pos >= 90 * r.n) AS p90_lead_time_days
FROM (SELECT DISTINCT carrier FROM lead) AS c
LEFT JOIN ranked AS r ON c.carrier IS NOT DISTINCT FROM r.carrier
GROUP BY c.carrier
