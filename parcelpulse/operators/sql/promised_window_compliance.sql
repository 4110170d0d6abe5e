-- Deliveries promised within the carrier's quoted business days; weekdays are listed one by one.
SELECT carrier, region, deliveries, quoted_business_days, within_quote, CAST((20000 * (within_quote) + (deliveries)) // nullif(2 * (deliveries), 0) AS DOUBLE) / 100 AS within_quote_pct
FROM (
    SELECT c.carrier, c.region, count(*) AS deliveries, q.quoted_business_days,
           CASE WHEN q.quoted_business_days IS NOT NULL THEN count(*) FILTER (
               WHERE promised_delivery_date >= ship_date AND len(list_filter(
                   generate_series(ship_date, promised_delivery_date, INTERVAL 1 DAY), lambda d: isodow(d) < 6)) <= q.quoted_business_days
           ) END AS within_quote
    FROM clean_deliveries c LEFT JOIN carrier_quotes q ON q.carrier = c.carrier
    GROUP BY c.carrier, c.region, q.quoted_business_days
)
