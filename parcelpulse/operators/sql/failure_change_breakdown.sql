, shipped AS (
    SELECT strftime(ship_date, '%Y-%m') AS ship_month, region, carrier, delivery_status ILIKE 'failed%' AS failed
    FROM clean_deliveries WHERE ship_date IS NOT NULL
), months AS (
    SELECT ship_month, lag(ship_month) OVER (ORDER BY ship_month) AS previous_month, n,
           lag(n) OVER (ORDER BY ship_month) AS n0, rate, lag(rate) OVER (ORDER BY ship_month) AS rate0
    FROM (SELECT ship_month, count(*) AS n, avg(failed::INT) AS rate FROM shipped GROUP BY ship_month)
), pairs AS (
    SELECT m.*, s.region, s.carrier,
           count(*) FILTER (s.ship_month = m.ship_month) AS deliveries,
           count(*) FILTER (s.ship_month = m.previous_month) AS previous_deliveries,
           avg(failed::INT) FILTER (s.ship_month = m.ship_month) AS now,
           avg(failed::INT) FILTER (s.ship_month = m.previous_month) AS before
    FROM months m JOIN shipped s ON s.ship_month IN (m.ship_month, m.previous_month)
    WHERE m.previous_month IS NOT NULL
    GROUP BY ALL
)
SELECT ship_month, previous_month, region, carrier, deliveries, previous_deliveries,
       (coalesce(now, before) - coalesce(before, now)) * (deliveries / n + previous_deliveries / n0) / 2 AS performance_effect,
       (deliveries / n - previous_deliveries / n0) * (coalesce(now, before) + coalesce(before, now) - rate - rate0) / 2 AS mix_effect
FROM pairs
