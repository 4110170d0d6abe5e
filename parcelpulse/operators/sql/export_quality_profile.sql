-- One row counting each kind of defect in the raw export.
SELECT count(*) AS raw_lines,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT source_file, source_line FROM delivery_export)) AS repeated_lines,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END IS NULL) AS unusable_ids,
       (SELECT count(DISTINCT delivery_id) FROM export_lines) AS distinct_ids,
       count(*) - count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END IS NULL)
         - (SELECT count(DISTINCT delivery_id) FROM export_lines) AS surplus_copies,
       count(*) FILTER (WHERE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(region, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') = 'Unknown') AS blank_regions,
       count(*) FILTER (WHERE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(region, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') <> 'Unknown' AND region IS DISTINCT FROM coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(region, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown')) AS noncanonical_region,
       count(*) FILTER (WHERE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(carrier, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') <> 'Unknown' AND carrier IS DISTINCT FROM coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(carrier, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown')) AS noncanonical_carrier,
       count(*) FILTER (WHERE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(delivery_status, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') <> 'Unknown' AND delivery_status IS DISTINCT FROM coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(delivery_status, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown')) AS noncanonical_status,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%m/%d/%Y') AS DATE) END IS NOT NULL) AS dates_mdy,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%Y-%m-%d') AS DATE) END IS NOT NULL) AS dates_iso,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END IS NOT NULL) + count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%d-%b-%Y') AS DATE) END IS NOT NULL) AS dates_dmy,
       count(*) FILTER (WHERE coalesce((trim(ship_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false)) + count(*) FILTER (WHERE coalesce((trim(promised_delivery_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false)) + count(*) FILTER (WHERE coalesce((trim(actual_delivery_date, ' ') <> '' AND coalesce(CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) IS NULL), false)) AS bad_dates
FROM delivery_export
