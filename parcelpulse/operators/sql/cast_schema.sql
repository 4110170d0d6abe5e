-- Every line with its types; labels untouched.
SELECT CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END AS delivery_id,
       CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS order_id,
       region, carrier,
       coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END) AS ship_date,
       coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) AS promised_delivery_date,
       coalesce(CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) AS actual_delivery_date,
       delivery_status, failure_reason_code, order_complete,
       CASE WHEN regexp_full_match(trim(distance_miles, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(distance_miles, ' ') AS INTEGER) END AS distance_miles,
       source_file, source_line, extracted_at
FROM delivery_export
