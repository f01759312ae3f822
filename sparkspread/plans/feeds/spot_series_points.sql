SELECT payload_id, position, 'PS_' || series_id AS series_id, series_id AS commodity_code, 'EIA' AS source,
       'daily' AS frequency, price_date, value AS price_value, 0::DOUBLE AS volume
FROM {{payload_elements}}
WHERE feed = 'eia_spot' AND price_date IS NOT NULL AND value IS NOT NULL
