WITH due AS (
    SELECT code, eia_series_id, day::DATE AS day, row_number() OVER (PARTITION BY code ORDER BY day) AS place
    FROM energy_commodities, generate_series(DATE '2025-10-01', DATE '2025-10-31', INTERVAL 1 DAY) AS days (day)
    WHERE eia_series_id <> '' AND (isodow(day) <= 5 OR energy_type = 'Electricity')
),
missing AS (
    SELECT code, eia_series_id, day, place - row_number() OVER (PARTITION BY code ORDER BY day) AS gap
    FROM due
    WHERE NOT EXISTS (
        FROM price_series WHERE commodity_code = code AND price_date = day AND source = 'EIA' AND isfinite(price_value)
    )
)
SELECT code AS commodity_code, eia_series_id AS series_id, min(day) AS start_date, max(day) AS end_date,
       count(*) AS missing_days
FROM missing
GROUP BY code, eia_series_id, gap
