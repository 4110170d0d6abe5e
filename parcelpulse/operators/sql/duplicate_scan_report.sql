-- Usable ids carried by two or more lines.
SELECT delivery_id, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM export_lines WHERE delivery_id IS NOT NULL
GROUP BY delivery_id HAVING count(*) >= 2
