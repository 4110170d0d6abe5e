, feed AS (
    SELECT coalesce(nullif(regexp_extract(source_file, 'plant_([0-9]+)', 1), ''), '-') AS plant,
           CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS day, source_file, source_line
    FROM delivery_export
), files AS (
    SELECT plant, day, source_file, count(*) AS all_lines, count(DISTINCT source_line) AS lines,
           greatest(max(source_line) - 1, 0) - count(DISTINCT source_line) FILTER (WHERE source_line > 1) AS missing
    FROM feed GROUP BY ALL
), days AS (
    SELECT plant, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM feed GROUP BY plant
)
-- Files and lines per plant and day, days without files included.
SELECT nullif(plant, '-') AS plant, day AS extract_date, count(source_file) AS files, coalesce(sum(lines), 0) AS lines,
       coalesce(sum(all_lines - lines), 0) AS repeated_lines, coalesce(sum(missing), 0) AS missing_lines
FROM days LEFT JOIN files USING (plant, day) GROUP BY ALL
