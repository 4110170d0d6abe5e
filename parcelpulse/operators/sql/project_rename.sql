-- The 11 business columns under the export's header names.
SELECT delivery_id AS Delivery_ID, order_id AS Order_ID, region AS Region, carrier AS Carrier, ship_date AS Ship_Date, promised_delivery_date AS Promised_Delivery_Date, actual_delivery_date AS Actual_Delivery_Date, delivery_status AS Delivery_Status, failure_reason_code AS Failure_Reason_Code, order_complete AS Order_Complete, distance_miles AS Distance_Miles
FROM delivery_export
