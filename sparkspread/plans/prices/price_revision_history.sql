WITH sightings AS (
    SELECT commodity_code, source, price_date, ingested_at, max(price_value) AS price_value
    FROM price_series
    WHERE price_date IS NOT NULL AND isfinite(price_value)
    GROUP BY ALL
),
marked AS (
    SELECT *, price_value IS DISTINCT FROM lag(price_value) OVER (
        PARTITION BY commodity_code, source, price_date ORDER BY ingested_at) AS is_new
    FROM sightings
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY commodity_code, source, price_date ORDER BY ingested_at)::INT AS version
    FROM marked
)
SELECT commodity_code, source, price_date, version, price_value, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY commodity_code, source, price_date ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY commodity_code, source, price_date, version, price_value
