WITH quotes AS (
    SELECT * FROM price_series
    WHERE price_date IS NOT NULL AND isfinite(price_value)
    QUALIFY row_number() OVER (
        PARTITION BY commodity_code, source, price_date ORDER BY ingested_at DESC, price_value DESC) = 1
)
SELECT commodity_code, other.source, count(main.source) AS shared_days, count(*) - count(main.source) AS extra_days,
       count(*) FILTER (other.price_value <> main.price_value) AS differing_days,
       avg(abs(other.price_value - main.price_value)) AS mean_abs_diff,
       max(abs(other.price_value - main.price_value)) AS max_abs_diff
FROM quotes AS other LEFT JOIN (SELECT * FROM quotes WHERE source = 'EIA') AS main USING (commodity_code, price_date)
WHERE other.source <> 'EIA'
GROUP BY commodity_code, other.source
