-- Each distinct date text with the date it denotes.
SELECT raw_value, coalesce(CASE WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(raw_value, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(raw_value, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(raw_value, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(raw_value, ' '), '%d-%b-%Y') AS DATE) END) AS parsed
FROM (SELECT DISTINCT raw_value FROM (
    SELECT ship_date AS raw_value FROM delivery_export UNION ALL
    SELECT promised_delivery_date FROM delivery_export UNION ALL
    SELECT actual_delivery_date FROM delivery_export) WHERE raw_value IS NOT NULL)
