-- The clean deliveries table.
SELECT * FROM clean_deliveries
