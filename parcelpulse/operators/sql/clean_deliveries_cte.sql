-- Clean deliveries over the raw export, stated in DuckDB SQL.
-- Each export line is typed and its labels cleaned; lines without a usable id are
-- dropped; per id the line with a known region, then the first in source order, wins.
WITH export_lines AS (
    SELECT
        CASE WHEN regexp_full_match(trim(delivery_id, ' '), '[0-9]{1,18}') THEN TRY_CAST(trim(delivery_id, ' ') AS BIGINT) END AS delivery_id,
        CASE WHEN regexp_full_match(trim(order_id, ' '), '[0-9]+') THEN TRY_CAST(trim(order_id, ' ') AS BIGINT) END AS order_id,
        coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(region, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS region,
        coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(carrier, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS carrier,
        coalesce(
            CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%b-%Y') AS DATE) END) AS ship_date,
        coalesce(
            CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(trim(promised_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(promised_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) AS promised_delivery_date,
        coalesce(
            CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%m/%d/%Y') AS DATE) END,
            CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(trim(actual_delivery_date, ' '), '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(trim(actual_delivery_date, ' '), '%d-%b-%Y') AS DATE) END) AS actual_delivery_date,
        coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(delivery_status, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS delivery_status,
        nullif(trim(failure_reason_code, ' '), '') AS failure_reason_code,
        nullif(trim(order_complete, ' '), '') AS order_complete,
        CASE WHEN regexp_full_match(trim(distance_miles, ' '), '[0-9]+') THEN TRY_CAST(trim(distance_miles, ' ') AS INTEGER) END AS distance_miles,
        source_file,
        source_line,
        extracted_at
    FROM delivery_export
),
clean_deliveries AS (
    SELECT delivery_id, order_id, region, carrier, ship_date, promised_delivery_date, actual_delivery_date,
           delivery_status, failure_reason_code, order_complete, distance_miles
    FROM export_lines
    WHERE delivery_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id ORDER BY region = 'Unknown', extracted_at, source_file, source_line) = 1
)
