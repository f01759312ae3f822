SELECT *
FROM price_series
WHERE price_date IS NOT NULL AND isfinite(price_value)
QUALIFY row_number() OVER (
    PARTITION BY commodity_code, price_date
    ORDER BY ingested_at DESC, price_value DESC, source, commodity_name NULLS LAST) = 1
