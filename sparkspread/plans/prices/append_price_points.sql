SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM price_points
UNION ALL
SELECT 'PS_' || series_id, series_id, 'EIA', 'daily', price_date, value, 0, fetched_at
FROM {{payload_elements}}
WHERE feed = 'eia_spot' AND price_date IS NOT NULL AND value IS NOT NULL
