-- The first 100 lines in source order.
SELECT * FROM delivery_export ORDER BY extracted_at, source_file, source_line LIMIT 100
