, daily AS (
    SELECT region, carrier, ship_date, count(*) AS n, count(*) FILTER (delivery_status ILIKE 'failed%') AS failed
    FROM clean_deliveries WHERE ship_date IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT d.region, d.carrier, d.ship_date,
           sum(e.n) FILTER (e.ship_date > d.ship_date - 7)::BIGINT AS deliveries,
           sum(e.failed) FILTER (e.ship_date > d.ship_date - 7)::BIGINT AS failures,
           sum(e.n) FILTER (e.ship_date <= d.ship_date - 7)::BIGINT AS usual_deliveries,
           sum(e.failed) FILTER (e.ship_date <= d.ship_date - 7)::BIGINT AS usual_failures
    FROM daily d JOIN daily e
        ON e.region = d.region AND e.carrier = d.carrier AND e.ship_date BETWEEN d.ship_date - 34 AND d.ship_date
    GROUP BY d.region, d.carrier, d.ship_date
)
SELECT * FROM counts
WHERE deliveries >= 15 AND usual_deliveries >= 15 AND failures > 0
  AND failures * usual_deliveries >= 2 * usual_failures * deliveries
