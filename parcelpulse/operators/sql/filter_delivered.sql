-- Clean deliveries delivered at the first attempt.
SELECT * FROM clean_deliveries WHERE delivery_status IN ('Delivered', 'Delivered - Late')
