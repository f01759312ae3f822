SELECT coalesce(energy_type, 'Unknown') AS energy_type, month(price_date)::INT AS month,
       avg(price_index) AS mean_index, median(price_index) AS median_index,
       count(*) AS price_count, count(DISTINCT commodity_code) AS code_count
FROM (
    SELECT *, 100 * price_value / avg(price_value) OVER (PARTITION BY commodity_code) AS price_index
    FROM {{daily_prices}}
    WHERE price_value > 0
) LEFT JOIN energy_commodities ON code = commodity_code
GROUP BY 1, 2
