-- Lines cleaning cannot use or trust, one row per reason.
SELECT DISTINCT source_file, source_line, reason, delivery_id FROM (
    SELECT source_file, source_line, 'bad_id' AS reason, delivery_id FROM delivery_export
    WHERE CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END IS NULL
    UNION ALL
    SELECT source_file, source_line, 'missing_date', delivery_id FROM delivery_export
    WHERE coalesce(trim(ship_date, ' '), '') = '' OR coalesce(trim(promised_delivery_date, ' '), '') = ''
    UNION ALL
    SELECT source_file, source_line, 'bad_date', delivery_id FROM delivery_export
    WHERE coalesce((trim(ship_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false) OR coalesce((trim(promised_delivery_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false)
       OR coalesce((trim(actual_delivery_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false)
    UNION ALL
    SELECT source_file, source_line, 'unknown_status', delivery_id FROM delivery_export
    WHERE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(delivery_status, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') NOT IN ('Delivered', 'Delivered - Late', 'Failed - Wrong Address',
          'Failed - Carrier Delay', 'Failed - Customer Unavailable')
)
