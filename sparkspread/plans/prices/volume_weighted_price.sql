SELECT commodity_code, price_date, count(*) AS series_count, sum(weight) AS total_volume,
       avg(price_value) AS mean_price, sum(price_value * weight) / nullif(sum(weight), 0) AS weighted_price
FROM (
    SELECT *, if(isfinite(volume) AND volume > 0, volume, 0) AS weight
    FROM price_points
    WHERE frequency = 'daily' AND price_date IS NOT NULL AND isfinite(price_value)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, commodity_code, price_date ORDER BY added_at DESC, price_value DESC, weight DESC) = 1
)
GROUP BY commodity_code, price_date
