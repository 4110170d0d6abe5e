, attributes AS (
    SELECT region, carrier, isodow(ship_date)::INT AS ship_weekday,
           date_diff('day', ship_date, promised_delivery_date)::INT AS promised_days,
           distance_miles // 100 * 100 AS from_miles, delivery_status ILIKE 'failed%' AS failed
    FROM clean_deliveries
), segments AS (
    SELECT region, carrier, ship_weekday, promised_days, from_miles,
           grouping(region) AS a, grouping(carrier) AS b, grouping(ship_weekday) AS c,
           grouping(promised_days) AS d, grouping(from_miles) AS e,
           count(*) AS deliveries, count(*) FILTER (failed) AS failures, failures / deliveries AS failure_rate
    FROM attributes
    GROUP BY CUBE (region, carrier, ship_weekday, promised_days, from_miles)
    HAVING count(*) >= 15
), compared AS (
    SELECT s.*, (
        SELECT max(w.failure_rate) FROM segments w
        WHERE w.a + w.b + w.c + w.d + w.e > s.a + s.b + s.c + s.d + s.e
          AND (w.a = 1 OR s.a = 0 AND w.region IS NOT DISTINCT FROM s.region)
          AND (w.b = 1 OR s.b = 0 AND w.carrier IS NOT DISTINCT FROM s.carrier)
          AND (w.c = 1 OR s.c = 0 AND w.ship_weekday IS NOT DISTINCT FROM s.ship_weekday)
          AND (w.d = 1 OR s.d = 0 AND w.promised_days IS NOT DISTINCT FROM s.promised_days)
          AND (w.e = 1 OR s.e = 0 AND w.from_miles IS NOT DISTINCT FROM s.from_miles)
    ) AS broader_rate
    FROM segments s
)
SELECT concat_ws(',', CASE a WHEN 0 THEN 'region' END, CASE b WHEN 0 THEN 'carrier' END, CASE c WHEN 0 THEN 'ship_weekday' END,
                 CASE d WHEN 0 THEN 'promised_days' END, CASE e WHEN 0 THEN 'from_miles' END) AS attributes,
       region, carrier, ship_weekday, promised_days, from_miles, deliveries, failures, failure_rate, broader_rate
FROM compared
WHERE failures > deliveries * broader_rate
  AND failures - deliveries * broader_rate >= 4 * sqrt(deliveries * broader_rate * (1 - broader_rate))
