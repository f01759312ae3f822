SELECT payload_id, -1 AS position, feed, series_id, failure AS reason,
       json_extract_string(document, '$.response.error') AS detail
FROM {{judged_payloads}}
WHERE failure IS NOT NULL
UNION ALL
SELECT payload_id, position, feed, series_id,
       CASE WHEN price_date IS NULL THEN 'bad_period' WHEN has_value THEN 'bad_value' ELSE 'missing_value' END, NULL
FROM {{payload_elements}}
WHERE feed = 'eia_spot' AND (price_date IS NULL OR value IS NULL)
