-- First line of each usable delivery id in source order.
SELECT delivery_id, source_file, source_line, extracted_at
FROM export_lines
WHERE delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY extracted_at, source_file, source_line) = 1
