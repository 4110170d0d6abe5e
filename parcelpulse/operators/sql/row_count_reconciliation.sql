-- Row counts before and after cleaning.
SELECT raw_rows, unusable_id_rows, clean_rows, raw_rows - unusable_id_rows - clean_rows AS removed_copies
FROM (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE delivery_id IS NULL) AS unusable_id_rows FROM export_lines),
     (SELECT count(*) AS clean_rows FROM clean_deliveries)
