-- Each distinct label with its cleaned value or Unknown.
SELECT field, raw_value, coalesce(nullif(array_to_string(list_transform(regexp_extract_all(trim(regexp_replace(regexp_replace(raw_value, '[\x00-\x1F]', '', 'g'), ' {2,}', ' ', 'g'), ' '), '\p{L}+|\P{L}+'), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), ''), ''), 'Unknown') AS label
FROM (SELECT DISTINCT field, raw_value FROM (SELECT 'region' AS field, region AS raw_value FROM delivery_export UNION ALL SELECT 'carrier', carrier FROM delivery_export UNION ALL SELECT 'delivery_status', delivery_status FROM delivery_export))
