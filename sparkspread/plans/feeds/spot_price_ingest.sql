SELECT code AS commodity_code, name AS commodity_name, price_date, value AS price_value, 'EIA' AS source,
       fetched_at AS ingested_at, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date
FROM {{payload_elements}} JOIN {{tracked_commodities}} ON eia_series_id = series_id
WHERE feed = 'eia_spot' AND price_date IS NOT NULL AND value IS NOT NULL
