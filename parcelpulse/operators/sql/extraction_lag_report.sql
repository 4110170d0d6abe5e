-- Days from ship date to a delivery's first export line, per plant and extraction month.
SELECT plant, strftime(day, '%Y-%m') AS extract_month, count(*) AS deliveries, count(lag) AS dated_deliveries,
       avg(lag) AS avg_lag_days, quantile_disc(lag, 0.9) AS p90_lag_days, max(lag) AS max_lag_days
FROM (
    SELECT f.plant, f.day, date_diff('day', c.ship_date, f.day) AS lag
    FROM clean_deliveries c JOIN (
        SELECT delivery_id, nullif(regexp_extract(source_file, 'plant_([0-9]+)', 1), '') AS plant,
               CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS day
        FROM export_lines WHERE delivery_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY extracted_at, source_file, source_line) = 1
    ) f USING (delivery_id)
)
GROUP BY ALL
