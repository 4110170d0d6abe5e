-- Every line's raw labels beside their clean forms, with promised business days.
SELECT CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END AS delivery_id,
       region AS region_raw, coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(region, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS region_clean,
       carrier AS carrier_raw, coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(carrier, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS carrier_clean,
       delivery_status AS status_raw, coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(delivery_status, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS status_clean,
       CAST(CASE WHEN date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END)) <= date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END)) THEN (5 * floor((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END)) + 1) / 7) + least((((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END)) + 1) % 7) + 7) % 7, 5)) - (5 * floor((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END))) / 7) + least((((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END))) % 7) + 7) % 7, 5)) ELSE (5 * floor((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END))) / 7) + least((((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END))) % 7) + 7) % 7, 5)) - (5 * floor((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END)) + 1) / 7) + least((((date_diff('day', DATE '1970-01-05', coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END)) + 1) % 7) + 7) % 7, 5)) END AS INTEGER) AS business_days
FROM delivery_export
